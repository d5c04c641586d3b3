"""String normalization for codes and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

DEPARTURES, ARRIVALS = "departures", "arrivals"

# The API's activity type values for departures and arrivals, in lowercase.
DEPARTURE_WORDS = ("avgang", "avgång", "avgångar", "departure")
ARRIVAL_WORDS = ("ankomst", "ankomster", "arrival")


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only strips spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def station_code(signature: Column | str) -> Column:
    """Normalize a station signature for use as a join key: uppercase, with all whitespace removed."""
    return F.upper(F.regexp_replace(signature, r"(?U)\s+", ""))


def activity_kind(activity_type: Column | str) -> Column:
    """Map an activity type to 'departures', 'arrivals' or null. Matching ignores case but does not trim whitespace."""
    lowercase_type = F.lower(activity_type)
    return F.when(lowercase_type.isin(*DEPARTURE_WORDS), DEPARTURES).when(
        lowercase_type.isin(*ARRIVAL_WORDS), ARRIVALS
    )


def concat_labels(variant: Column, field: str) -> Column:
    """Join a variant's distinct labels with commas, preserving order. Return null if there are none.

    The variant may be an array or a single item. Objects use `field` as their label; scalars use their value.
    """

    def extract_label(item: Column) -> Column:
        is_scalar = ~F.schema_of_variant(item).rlike("^(OBJECT|ARRAY)")
        scalar_text = F.when(is_scalar, item.try_cast("string"))
        return trimmed(
            F.coalesce(F.try_variant_get(item, f"$.{field}", "string"), scalar_text)
        )

    items = F.coalesce(
        F.try_variant_get(variant, "$", "array<variant>"), F.array(variant)
    )
    labels = F.array_distinct(
        F.filter(F.transform(items, extract_label), lambda text: text != "")
    )
    # A null initial value makes an empty array return null without evaluating `labels` twice.
    joined = F.aggregate(
        labels,
        F.lit(None).cast("string"),
        lambda acc, text: F.concat_ws(",", acc, text),
    )
    return F.when(variant.isNotNull(), joined)
