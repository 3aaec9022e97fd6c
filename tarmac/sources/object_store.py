"""Per-bucket S3 credentials loaded from a configuration file.

Not needed if the cluster has an IAM role or another credential provider, since ``s3a://`` paths
then work without extra setup. In both cases Spark needs Hadoop's S3A connector on its classpath.
"""

from __future__ import annotations

from configparser import ConfigParser
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from tarmac.workspace import SHARED_FOLDER_SETTING

_PROVIDER_PACKAGE = "org.apache.hadoop.fs.s3a"


@dataclass(frozen=True)
class Credentials:
    """AWS credentials. Secrets are excluded from ``repr`` to keep them out of logs."""

    access_key_id: str
    secret_access_key: str = field(repr=False)
    session_token: str | None = field(default=None, repr=False)

    @classmethod
    def from_config(cls, text: str, section: str = "AWS") -> Credentials:
        """Parse ``AWS_ACCESS_KEY_ID`` and ``AWS_SECRET_ACCESS_KEY`` from INI text.

        ``AWS_SESSION_TOKEN`` is optional.
        """
        parser = ConfigParser(interpolation=None)
        parser.read_string(text)

        def get_required(option: str) -> str:
            if value := parser.get(section, option, fallback=None):
                return value
            raise ValueError(f"{option} is not set in section [{section}]")

        token = parser.get(section, "AWS_SESSION_TOKEN", fallback=None) or None
        return cls(
            get_required("AWS_ACCESS_KEY_ID"),
            get_required("AWS_SECRET_ACCESS_KEY"),
            token,
        )

    def settings_for(self, uri: str) -> dict[str, str]:
        """Return Hadoop settings that scope these credentials to the bucket of ``uri``."""
        parsed_uri = urlsplit(uri)
        if parsed_uri.scheme != "s3a":
            return {}
        kind = "Temporary" if self.session_token else "Simple"
        settings = {
            "aws.credentials.provider": f"{_PROVIDER_PACKAGE}.{kind}AWSCredentialsProvider",
            "access.key": self.access_key_id,
            "secret.key": self.secret_access_key,
            "session.token": self.session_token,
        }
        prefix = f"fs.s3a.bucket.{parsed_uri.netloc}"
        return {f"{prefix}.{key}": value for key, value in settings.items() if value}

    def grant(self, spark: SparkSession, *uris: str) -> None:
        """Configure these credentials for the buckets of ``uris`` and the shared directory.

        Call this before reading from any of them. Table reads use the session configuration,
        while checkpoints use the SparkContext's Hadoop configuration, so both are set.
        """
        for uri in (*uris, spark.conf.get(SHARED_FOLDER_SETTING, "")):
            for key, value in self.settings_for(uri).items():
                spark.conf.set(key, value)
                spark.sparkContext._jsc.hadoopConfiguration().set(key, value)

    def startup_settings(self, shared_dir: str) -> dict[str, str]:
        """Return settings for a new session, which opens ``shared_dir`` before `grant` can run."""
        settings = self.settings_for(shared_dir)
        return {f"spark.hadoop.{key}": value for key, value in settings.items()}


def has_credentials_for(spark: SparkSession, uri: str) -> bool:
    """Return True if ``uri`` is not S3A, or both session and context have its bucket's key."""
    parsed_uri = urlsplit(uri)
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    key = f"fs.s3a.bucket.{parsed_uri.netloc}.secret.key"
    return parsed_uri.scheme != "s3a" or bool(
        spark.conf.get(key, None) and hadoop_conf.get(key)
    )
