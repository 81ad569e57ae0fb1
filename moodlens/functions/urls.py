"""A normal form of page addresses, so that mistyped ones still match."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_url(url: Column) -> Column:
    """``url`` without blanks and line breaks around it, without query, fragment and slashes at
    the end, and with scheme and host in lower case. The path keeps its case; null stays null.
    """
    bare = F.regexp_replace(F.regexp_replace(url, r"^[ \t\r\n]+|[ \t\r\n]+\z", ""), r"(?s)[?#].*\z", "")
    bare = F.rtrim(bare, F.lit("/"))
    site = F.regexp_extract(bare, r"(?s)^(.*?://[^/]*)", 1)
    lower = F.translate(site, string.ascii_uppercase, string.ascii_lowercase)
    return F.concat(lower, F.substr(bare, F.length(site) + 1))
