from tests import conftest as shared

spark = shared.spark
data_dir = shared.data_dir
scratch_dir = shared.scratch_dir
