"""Column expressions for clip links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File-share host used by the delivered manifests.
DEFAULT_SHARE_HOST = "drive.filedrop.example"
UNSUPPORTED_SHARE_LINK = "Unsupported Drive link"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def share_file_id(url, host: str = DEFAULT_SHARE_HOST) -> Column:
    """File id of a share link (text after 'id=' or '/file/d/'), null for other links."""
    url = _col(url)
    by_query = F.regexp_extract(url, r"id=([^&#]*)", 1)
    by_path = F.regexp_extract(url, r"/file/d/([^/?&#]*)", 1)
    return (F.when(~url.contains(host), F.lit(None).cast("string"))
            .when(url.contains("id="), by_query)
            .when(url.contains("/file/d/"), by_path)
            .otherwise(F.lit("")))


def resolved_url(url, host: str = DEFAULT_SHARE_HOST) -> Column:
    """Direct download link: share links become '<host>/uc?id=<id>', others pass through."""
    url = _col(url)
    fid = share_file_id(url, host)
    return (F.when(~url.contains(host), url)
            .when(fid != "", F.concat(F.lit(f"https://{host}/uc?id="), fid))
            .otherwise(F.lit(None).cast("string")))


def resolve_error(url, host: str = DEFAULT_SHARE_HOST) -> Column:
    url = _col(url)
    return F.when(url.contains(host) & (share_file_id(url, host) == ""),
                  F.lit(UNSUPPORTED_SHARE_LINK)).otherwise(F.lit(None).cast("string"))


def url_host(url) -> Column:
    """Text between '://' and the next '/'."""
    return F.regexp_extract(_col(url), r"://([^/]*)", 1)


def url_extension(url) -> Column:
    """Lower-cased extension of the last path segment, ignoring any query; '' if none."""
    url = _col(url)
    no_query = F.substring_index(url, "?", 1)
    segment = F.substring_index(no_query, "/", -1)
    return F.when(segment.contains("."), F.lower(F.substring_index(segment, ".", -1))).otherwise(F.lit(""))
