"""Declared schemas of the source tables and of the tables the jobs write.

Reads never infer types: a file whose columns do not match fails the read.
"""

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
QTY = T.DecimalType(18, 4)
DOUBLES = T.ArrayType(_D)


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


TICKETS = _struct(("doc_type", _I, False), ("branch_id", _L, False), ("station_id", _I, False),
                  ("folio", _L, False), ("sold_at", _S, True), ("loaded_at", T.TimestampNTZType(), False))
TICKET_LINES = _struct(("doc_type", _I, False), ("branch_id", _L, False), ("station_id", _I, False),
                       ("folio", _L, False), ("product_code", _S, False), ("qty", QTY, True))
MOVEMENTS = _struct(("branch_id", _L, False), ("station_id", _I, False), ("folio", _L, False),
                    ("product_code", _S, False), ("move_type", _I, True), ("move_qty", QTY, True))
DENIED_SALES = _struct(("product_code", _S, False), ("branch_id", _L, False), ("station_id", _I, False),
                       ("denied_at", T.TimestampNTZType(), False), ("qty_requested", _I, True))
PRODUCTS = _struct(("product_code", _S, False), ("product_name", _S, True))
STOCK_LEVELS = _struct(("branch_id", _L, False), ("product_code", _S, False), ("on_hand", QTY, True),
                       ("updated_at", T.TimestampNTZType(), False))
LEAD_TIMES = _struct(("branch_id", _L, False), ("product_code", _S, False), ("lead_days", _I, True))
BRANCHES = _struct(("branch_id", _L, False), ("branch_name", _S, False), ("city", _S, True),
                   ("opened_on", T.DateType(), True), ("active", T.BooleanType(), False),
                   ("stations", _I, False))
SALES_UPLOADS = _struct(("upload_id", _L, False), ("row_seq", _I, False), ("product_code", _S, True),
                        ("product_name", _S, True), ("units_sold", _D, True), ("sale_date", _S, True),
                        ("branch_id", _L, True), ("units_moved", _D, True))
PLAN_REQUESTS = _struct(("upload_id", _L, False), ("branch_id", _L, False), ("start_date", _S, True),
                        ("submitted_at", T.TimestampNTZType(), False))
MODEL_STORE = _struct(("branch_id", _L, False), ("product_code", _S, False), ("run_id", _L, False),
                      ("trained_at", T.TimestampNTZType(), False), ("status", _S, False),
                      ("error", _S, True), ("p", _I, True), ("d", _I, True), ("q", _I, True),
                      ("mean", _D, True), ("ar", DOUBLES, True), ("ma", DOUBLES, True),
                      ("sigma2", _D, True), ("aic", _D, True), ("n_obs", _I, False),
                      ("last_date", T.DateType(), False), ("last_values", DOUBLES, True),
                      ("last_residuals", DOUBLES, True))

SOURCE_SCHEMAS = {
    "tickets": TICKETS,
    "ticket_lines": TICKET_LINES,
    "movements": MOVEMENTS,
    "denied_sales": DENIED_SALES,
    "products": PRODUCTS,
    "stock_levels": STOCK_LEVELS,
    "lead_times": LEAD_TIMES,
    "branches": BRANCHES,
    "sales_uploads": SALES_UPLOADS,
    "plan_requests": PLAN_REQUESTS,
    "model_store": MODEL_STORE,
}

# Column names of the per-branch CSV export, in file order, and the columns they carry.
EXPORT_COLUMNS = [
    ("CodigoArticulo", "product_code"),
    ("DescripcionArticulo", "product_name"),
    ("TotalVendido", "units_sold"),
    ("FechaVenta", "sale_date"),
    ("Sucursal", "branch_id"),
    ("InventarioMovimiento", "units_moved"),
]

# Key columns used throughout.
TICKET_KEY = ["doc_type", "branch_id", "station_id", "folio"]
MOVE_KEY = ["branch_id", "station_id", "folio", "product_code"]
DENIED_KEY = ["product_code", "branch_id", "station_id"]
SERIES_KEY = ["branch_id", "product_code"]
