"""Command line: run one job over a folder of source tables.

    python -m restock JOB DATA_DIR [--output PATH] [--show N] [--master URL]

The result is written as Parquet to ``--output`` when given, else its first rows are
printed. ``python -m restock --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from restock.plans import (analytics, audits, best_method, daily_demand, history, intervals, lake, merge, modeling, nightly,
                           ordering, planning, reconciliation, stockouts, training)

JOBS = {
    module.__name__.rsplit(".", 1)[-1] + "." + name: getattr(module, name)
    for module, names in [
        (history, ["branch_sales_history", "all_branch_sales_history", "holdout_sales", "count_once_sales_history",
                   "branch_export_manifest", "history_export_reload", "product_sales_history"]),
        (analytics, ["branch_daily_totals", "monthly_sales_rollup", "top_products_per_branch", "weekday_profile",
                     "active_assortment", "days_since_last_sale", "cold_start_products", "series_lengths",
                     "training_row_audit", "sales_series_query", "calendar_daily_series", "current_stock",
                     "stock_coverage", "stock_gaps", "approx_distinct_products", "approx_sales_quantiles",
                     "approx_top_products"]),
        (audits, ["repeated_row_audit", "orphan_lines", "lines_without_movements", "denied_sales_impact",
                  "movement_multiplicity", "shared_folios", "uncatalogued_sales", "ticket_time_validation",
                  "arrival_delay_profile"]),
        (modeling, ["current_models", "model_registry", "arima_forecast"]),
        (training, ["train_models", "calendar_train_models", "train_from_upload", "differencing_order",
                    "order_selection_search", "rolling_backtest", "baseline_forecasts", "forecast_evaluation",
                    "models_needing_refit", "model_state_refresh", "model_likelihood"]),
        (planning, ["plan_request_validation", "sales_upload_ingest", "upload_profile", "upload_unknown_codes",
                    "recent_observations", "products_in_upload", "product_search", "replenishment_report",
                    "report_summary", "reorder_totals", "series_status"]),
        (daily_demand, ["calendar_forecast", "reorder_by_lead_time", "sparse_demand_forecast"]),
        (ordering, ["retrain_and_report", "safety_stock_report", "branch_transfers"]),
        (nightly, ["nightly_restock"]),
        (intervals, ["forecast_intervals"]),
        (best_method, ["best_method_forecast"]),
        (reconciliation, ["reconciled_forecasts", "reconciliation_errors"]),
        (stockouts, ["restock_replay"]),
        (lake, ["pos_snapshot_load"]),
        (merge, ["daily_sales_merge"]),
    ]
    for name in names
}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m restock", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. planning.replenishment_report")
    parser.add_argument("data_dir", nargs="?", help="folder with one <table>.parquet per source table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL (default: the environment's)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a job from --list and a data folder")
    from restock.session import build_session
    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.data_dir)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
