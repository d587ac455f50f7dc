"""Create PyArrow filesystems using the endpoints and credentials in the Hadoop configuration."""

from collections.abc import Callable, Mapping
from urllib.parse import quote

from pyarrow import ArrowException, fs

SettingsLookup = Callable[[str], Mapping[str, str]]

# Maps each Arrow S3 option to its Hadoop config key, without the "fs.s3a." prefix.
_S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "role_arn": "assumed.role.arn",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


def open_filesystem(
    scheme: str, authority: str, path: str, get_settings: SettingsLookup
) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a location, or raise OSError if unavailable.

    ``get_settings`` returns the Hadoop settings under a given prefix, with the prefix stripped.
    """
    if scheme == "file":
        return fs.LocalFileSystem(), path
    try:
        if scheme in ("s3", "s3a", "s3n"):
            return (
                fs.S3FileSystem(**build_s3_options(authority, get_settings)),
                authority + path,
            )
        if scheme == "hdfs":
            options = {
                f"dfs.{name}": value for name, value in get_settings("dfs.").items()
            }
            return (
                fs.HadoopFileSystem(f"hdfs://{authority}", 0, extra_conf=options),
                path,
            )
        if scheme in ("gs", "abfs", "abfss"):
            return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")
    except (ArrowException, ValueError) as error:
        raise OSError(f"Arrow cannot open {scheme}://{authority}") from error
    raise OSError(f"Arrow has no file system for {scheme}://")


def build_s3_options(
    bucket: str, get_settings: SettingsLookup
) -> dict[str, str | bool]:
    """Build Arrow S3 options for a bucket. Per-bucket settings override the global ones."""
    s3a_conf = {**get_settings("fs.s3a."), **get_settings(f"fs.s3a.bucket.{bucket}.")}
    options = {
        option: s3a_conf[key]
        for option, key in _S3_OPTIONS.items()
        if s3a_conf.get(key)
    }
    if s3a_conf.get("connection.ssl.enabled") == "false":
        options["scheme"] = "http"
    if "endpoint_override" in options:
        options["force_virtual_addressing"] = (
            s3a_conf.get("path.style.access") != "true"
        )
    return options
