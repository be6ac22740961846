"""Entry points for all jobs and reports, each taking a SparkSession and a data folder.

The data folder contains the Parquet tables described in `gamerank.sources.tables`. Queries that write
output accept an `output_dir`, which defaults to scratch space that is deleted when the application ends.
"""

import datetime

# Default train/holdout cutoff: models train on games before this date and score games on or after it.
HOLDOUT_START = datetime.date(2024, 4, 1)
