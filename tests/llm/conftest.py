from tests.conftest import data_dir, spark

__all__ = ["data_dir", "spark"]
