"""Configure `s3a://` paths to use an S3-compatible object store.

This library never handles credentials. Hadoop's S3A client resolves them from its standard sources:
`AWS_ACCESS_KEY_ID` and `AWS_SECRET_ACCESS_KEY`, a credential provider, or the instance role.
"""

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ObjectStore:
    """Object store connection settings. Most self-hosted stores require path-style access."""

    endpoint: str
    path_style: bool = True

    def settings(self, root: str) -> dict[str, str]:
        """Return per-bucket Hadoop settings for `root`, or an empty dict for a non-S3A path."""
        if urlsplit(root).scheme != "s3a":
            return {}
        return {
            _bucket_config_key(root, "endpoint"): self.endpoint,
            _bucket_config_key(root, "path.style.access"): str(self.path_style).lower(),
        }

    def attach(self, spark: SparkSession, *roots: str) -> None:
        """Configure the session to use this store for `roots`. Call before first accessing them."""
        for root in roots:
            for key, value in self.settings(root).items():
                spark.conf.set(key, value)


def get_endpoint(spark: SparkSession, root: str) -> str | None:
    """Return the S3A endpoint configured for `root`, or None if it uses the default."""
    return _get_s3a_setting(spark, root, "endpoint")


def uses_path_style(spark: SparkSession, root: str) -> bool:
    return (_get_s3a_setting(spark, root, "path.style.access") or "").lower() == "true"


def _get_s3a_setting(spark: SparkSession, root: str, name: str) -> str | None:
    """Return the per-bucket S3A setting for `root`, falling back to the global setting."""
    for key in (_bucket_config_key(root, name), f"fs.s3a.{name}"):
        if value := spark.conf.get(key, None) or spark.conf.get(
            f"spark.hadoop.{key}", None
        ):
            return value
    return None


def _bucket_config_key(root: str, name: str) -> str:
    return f"fs.s3a.bucket.{urlsplit(root).netloc}.{name}"
