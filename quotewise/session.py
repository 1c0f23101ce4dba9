"""Building a SparkSession suited to the quote jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "quotewise",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs rely on.

    * UTC session time zone, so times shown and day partitions agree.
    * Adaptive query execution, which coalesces small shuffle partitions,
      splits skewed ones and turns joins into broadcasts when a side is
      measured small at run time.
    * ``checkpoint_dir`` (``spark.checkpoint.dir``): the shared folder that
      holds stream checkpoints, stores and intermediate tables. On a cluster
      it must be reachable from every node, for example on HDFS or S3.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
