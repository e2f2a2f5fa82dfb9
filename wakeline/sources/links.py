"""Archive download links found on index pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A double-quoted href whose value holds no quote and ends in the suffix.
def _href_pattern(suffix: str) -> str:
    return 'href="([^"]*' + suffix.replace(".", r"\.") + ')"'


def archive_links(pages: DataFrame, suffix: str = ".zip") -> DataFrame:
    """One row per matching link occurrence, resolved against the page's folder.

    Matching is case-sensitive and repeats are kept. A value starting with
    ``http`` is kept as it is; any other is prefixed with the page URL up to
    its last ``/``, then ``/``. Nothing else is normalised.
    """
    links = pages.select(
        "page_url",
        F.explode(F.regexp_extract_all(F.col("html"), F.lit(_href_pattern(suffix)), F.lit(1))).alias("_v"),
    )
    folder = F.regexp_extract(F.col("page_url"), r"^(.*)/", 1)
    url = F.when(F.col("_v").startswith("http"), F.col("_v")).otherwise(F.concat(folder, F.lit("/"), F.col("_v")))
    return links.select("page_url", url.alias("url"))
