"""Key normalisation: ZIP codes, search terms and street addresses.

All functions return a ``Column`` built from built-in expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space (the regex class \s).
_EDGE_SPACE = r"^\s+|\s+$"


def _col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip_space(x: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(x), _EDGE_SPACE, "")


def zip5(x: Column | str) -> Column:
    """Normalise a ZIP as scraped to its five-digit key.

    White space is trimmed; one to five digits are left-padded with zeros;
    a ZIP+4 form 'ddddd-dddd' keeps its first five digits; anything else,
    null included, gives null.
    """
    s = strip_space(x)
    return (F.when(s.rlike(r"^[0-9]{1,5}\z"), F.lpad(s, 5, "0"))
            .when(s.rlike(r"^[0-9]{5}-[0-9]{4}\z"), F.substring(s, 1, 5)))


def zip_form(x: Column | str) -> Column:
    """Classify how a ZIP is written: null, five, short, plus4, padded or other."""
    c = _col(x)
    s = strip_space(c)
    clean = r"^([0-9]{1,5}|[0-9]{5}-[0-9]{4})\z"
    return (F.when(c.isNull(), F.lit("null"))
            .when(c.rlike(r"^[0-9]{5}\z"), F.lit("five"))
            .when(c.rlike(r"^[0-9]{1,4}\z"), F.lit("short"))
            .when(c.rlike(r"^[0-9]{5}-[0-9]{4}\z"), F.lit("plus4"))
            .when(s.rlike(clean), F.lit("padded"))
            .otherwise(F.lit("other")))


def norm_term(x: Column | str) -> Column:
    """A business search term trimmed and lower-cased ('Food ' -> 'food')."""
    return F.lower(strip_space(x))


def address_key(street: Column | str, zipcode: Column | str) -> Column:
    """Street address lower-cased, trimmed and single-spaced, with its ZIP5.

    Null when either part is null; two rows with the same key describe the
    same property.
    """
    s = F.regexp_replace(F.lower(strip_space(street)), r"\s+", " ")
    z = zip5(zipcode)
    return F.when(s.isNotNull() & z.isNotNull(), F.concat_ws("|", s, z))


# The same ZIP5 rule as SQL text, for reference queries run outside Spark.
_STRIPPED = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
ZIP5_SQL = (f"CASE WHEN regexp_matches({_STRIPPED}, '^[0-9]{{{{1,5}}}}$') "
            f"THEN lpad({_STRIPPED}, 5, '0') "
            f"WHEN regexp_matches({_STRIPPED}, '^[0-9]{{{{5}}}}-[0-9]{{{{4}}}}$') "
            f"THEN substr({_STRIPPED}, 1, 5) END")


def zip5_sql(x: str) -> str:
    return ZIP5_SQL.format(x=x)
