"""Image keys: raw list paths to the shared image key.

``img/<Folder>/img_1.jpg`` becomes ``/<Folder>/img_1``: the characters before
the first ``/`` go (the ``/`` stays), and when the final path segment holds a
``.`` that is not its first character, the last ``.`` and what follows go.
Keys are compared by exact code points: no case folding, trimming or Unicode
normalization, so composed and decomposed accents stay different keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything before the first '/', only when a '/' exists.
_BEFORE_FIRST_SLASH = r"^[^/]*(?=/)"
# The last '.' of the final segment and what follows, unless that '.' opens the segment.
_LAST_EXTENSION = r"(?<=[^/])\.[^./]*$"


def normalize_key(path: Column | str) -> Column:
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(F.regexp_replace(col, _BEFORE_FIRST_SLASH, ""), _LAST_EXTENSION, "")


def stage_path(root: str, folder: str, key: Column, extension: str) -> Column:
    """File path of a key at one stage: ``root + folder + key + extension``."""
    return F.concat(F.lit(root), F.lit(folder), key, F.lit(extension))
