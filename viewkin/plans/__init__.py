"""End-to-end jobs that run on a folder of input tables.

Each job is a function of `(spark, data_dir)` that returns its result as a DataFrame. Anything a job
writes goes to a new folder (see `inputs.new_output_folder`); the inputs are never modified. Where a
result can be specified exactly, the `<JOB>_SQL` constant next to the job holds its reference query.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from viewkin.plans import (
    evaluating,
    graphs,
    loading,
    maintaining,
    matrices,
    recommending,
    tracking,
    training,
)

_MODULES = (
    loading,
    matrices,
    training,
    maintaining,
    recommending,
    tracking,
    evaluating,
    graphs,
)

# Register every public function defined in these modules as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
