import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

from tests.fixtures import data_root, sf001, sf0001, spark

__all__ = ["data_root", "sf001", "sf0001", "spark"]
