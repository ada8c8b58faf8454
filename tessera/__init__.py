"""tessera: distributed matrix, block, reduction, request, store and log jobs on Spark DataFrames.

Every public function maps DataFrames to DataFrames (or a SparkSession plus input paths to a
DataFrame) so Catalyst plans the whole job: filters and projections reach the Parquet scan,
aggregations run partially before each shuffle, and small, size-checked sides are broadcast.
"""

__version__ = "0.1.0"
