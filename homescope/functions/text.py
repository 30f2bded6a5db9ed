"""Text builders for captions, addresses, image links and number formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def rank_caption(label: Column | str, zipcode: Column | str, rank: Column | str,
                 out_of: Column | str, years: Column | str) -> Column:
    """'<label> Ranking: your Zip code <zip> ranks <R> out of <N> Zip code in <year>'.

    Null when the rank is null (concat propagates nulls).
    """
    return F.concat(_col(label), F.lit(" Ranking: your Zip code "), _col(zipcode),
                    F.lit(" ranks "), _col(rank).cast("string"), F.lit(" out of "),
                    _col(out_of).cast("string"), F.lit(" Zip code in "),
                    _col(years).cast("string"))


def full_address(street: Column | str, city: Column | str, state: Column | str,
                 zipcode: Column | str) -> Column:
    """Street, city, state and ZIP joined by ', ', skipping missing parts."""
    return F.concat_ws(", ", _col(street), _col(city), _col(state), _col(zipcode))


def image_url(prefix: str, zipcode: Column | str) -> Column:
    """The map image address of a ZIP: prefix + zipcode + '.webp'."""
    return F.concat(F.lit(prefix), _col(zipcode), F.lit(".webp"))


def format_value(x: Column | str, style: str) -> Column:
    """Format for display: 'percent' (2 places, %), 'grouped' (1,234) or 'integer'."""
    c = _col(x)
    if style == "percent":
        return F.concat(F.format_number(c * 100, 2), F.lit("%"))
    if style == "grouped":
        return F.format_number(c, 0)
    if style == "integer":
        # Python's '{:.0f}' rounds half to even, so 4.5 shows as '4'.
        return F.format_string("%.0f", F.bround(c.cast("double"), 0))
    raise ValueError(f"unknown style {style!r}")
