import csv
import io

import numpy as np
import pytest

from restock.session import checkpoint_root
from restock.sources.csv_records import csv_records, read_lines


@pytest.fixture
def small_parts(spark):
    checkpoint_root(spark)
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "700")
    yield
    spark.conf.set(name, before)


def made_up_file(seed: int, rows: int = 400) -> str:
    random = np.random.default_rng(seed)
    pieces = ['"', '""', ",", "\n", "\r\n", "é", "caja 20", "5", " ", "\n\n", "x" * 40]
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\r\n" if seed % 2 else "\n")
    writer.writerow(["DescripcionArticulo", "otro", "CodigoArticulo", "TotalVendido"])
    for i in range(rows):
        name = "".join(random.choice(pieces, random.integers(0, 7)))
        writer.writerow([name, "", f"{i:05d}", f"{i / 2}"])
        if random.random() < 0.1:
            out.write("\n")
        if random.random() < 0.1:
            out.write(f'tubo 5" largo,y 3",{i},2\n')  # quotes inside a field that isn't quoted
    return out.getvalue()


def test_no_file_has_no_record(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("\n\r\n\n")
    assert csv_records(read_lines(spark, str(tmp_path))).count() == 0
