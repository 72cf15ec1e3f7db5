"""String expressions for matching request text to stored listing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of cased letters (upper, lower or title case, any script) and the runs
# of everything else between them.
_CASED_RUNS = r"([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)"


def blank_to_null(col: Column) -> Column:
    """Null for a null or exactly empty string; any other text is kept as is."""
    return F.when(col != F.lit(""), col)


def title_case(col: Column) -> Column:
    """Title-case the way Python's ``str.title`` does.

    Within every maximal run of cased letters the first becomes upper-case
    and the rest lower-case; other characters are left alone.  So
    ``o'dorran`` gives ``O'Dorran`` and ``mccaslin`` gives ``Mccaslin``.
    Spark's ``initcap`` alone splits words only at spaces, which would give
    ``O'dorran``; here it is applied to each cased run separately.
    """
    runs = F.regexp_extract_all(col, F.lit(_CASED_RUNS), 1)
    return F.when(col.isNotNull(), F.array_join(F.transform(runs, F.initcap), ""))
