"""Reading loose JSON request bodies the way the marketplace's forms read them.

A body is parsed once into a VARIANT.  Absent members, JSON nulls, empty strings and
numbers written as text all mean different things to the validators, so every accessor
looks at the member's JSON type first:

* ``number`` follows the form rules for numbers: JSON numbers as they are, booleans as
  1 or 0, null and '' as 0, trimmed decimal text as its value, anything else (an absent
  member, an array, an object, hex or other text) as NaN.
* ``text`` is the member when it is a JSON string, else NULL.
* ``truthy`` is true for true, a non-zero number, a non-empty string, an array or an object.

``Member`` reads one member.  ``with_members`` first projects the type, text, number and
boolean readings of many members into columns, so that long rule chains over them stay
small enough for whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoardline.functions.text import form_trim

NAN = float("nan")
# Decimal text a form accepts as a number once trimmed: sign, digits, point, exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NUMERIC_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


# Bare NaN and Infinity tokens in a member value; they are read as numbers that are not
# finite (kept as text so that every number rule rejects them), as lenient JSON readers do.
_NON_NUMERIC_TOKEN = r"([\[:,]\s*)(-?Infinity|NaN)(?=\s*[,\]}])"


def parse(body: Column) -> Column:
    """The body as a VARIANT; NULL when it is not JSON.  Only text that fails to parse is
    tried again with its bare NaN and Infinity tokens quoted."""
    return F.coalesce(F.try_parse_json(body),
                      F.try_parse_json(F.regexp_replace(body, _NON_NUMERIC_TOKEN, '$1"$2"')))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def member(v: Column, key: str) -> Column:
    """The member as a VARIANT: SQL NULL when absent, a variant null for JSON null."""
    return F.try_variant_get(v, f"$.{key}", "variant")


class Member:
    """Readings of one JSON member, from the member itself or from projected columns.

    Two readings suffice: the member's JSON type and its text (strings as they are, other
    values in their JSON spelling).  Numbers and booleans are read from that text, and only
    in the branch where the type says they are numbers or booleans.
    """

    def __init__(self, kind: Column, as_string: Column):
        self.kind = kind
        self._s = as_string
        self._d = as_string.try_cast("double")
        self._b = as_string == "true"

    @classmethod
    def of(cls, v: Column, key: str) -> "Member":
        m = member(v, key)
        return cls(F.schema_of_variant(m), F.try_variant_get(m, "$", "string"))

    @classmethod
    def projected(cls, prefix: str) -> "Member":
        return cls(F.col(f"{prefix}_k"), F.col(f"{prefix}_s"))

    def present(self) -> Column:
        return self.kind.isNotNull()

    def is_null_or_absent(self) -> Column:
        return self.kind.isNull() | (self.kind == "VOID")

    def text(self) -> Column:
        """The value when it is a JSON string, else NULL."""
        return F.when(self.kind == "STRING", self._s)

    def spelled(self) -> Column:
        """Strings as they are, other values in their JSON spelling."""
        return self._s

    def blank(self) -> Column:
        """Absent, null or ''."""
        return self.is_null_or_absent() | F.coalesce(self.text() == "", F.lit(False))

    def is_number(self) -> Column:
        return F.coalesce(self.kind.rlike(_NUMERIC_KINDS), F.lit(False))

    def falsy(self) -> Column:
        """Absent, null, '', 0 or false."""
        return (self.blank() | ((self.kind == "BOOLEAN") & ~F.coalesce(self._b, F.lit(False)))
                | (self.is_number() & F.coalesce(self._d == 0, F.lit(False))))

    def number(self) -> Column:
        """The value as a number by the form rules, NaN when it is not one."""
        k = self.kind
        s = form_trim(self.text())
        return (F.when(k.isNull(), F.lit(NAN))
                .when(k == "VOID", F.lit(0.0))
                .when(k == "BOOLEAN", F.when(self._b, F.lit(1.0)).otherwise(F.lit(0.0)))
                .when(self.is_number(), self._d)
                .when(k == "STRING", F.when(s == "", F.lit(0.0))
                      .when(s.rlike(NUMERIC_TEXT), s.try_cast("double")).otherwise(F.lit(NAN)))
                .otherwise(F.lit(NAN)))

    def truthy(self) -> Column:
        k = self.kind
        return (F.when(k.isNull() | (k == "VOID"), F.lit(False))
                .when(k == "BOOLEAN", F.coalesce(self._b, F.lit(False)))
                .when(self.is_number(), F.coalesce(self._d != 0, F.lit(False)))
                .when(k == "STRING", F.coalesce(self._s != "", F.lit(False)))
                .otherwise(F.lit(True)))


def with_members(df: DataFrame, v: str, keys: list[str], prefix: str = "_f") -> DataFrame:
    """Project the readings of each member ``key`` of body column ``v`` into columns."""
    cols = []
    for key in keys:
        m = member(F.col(v), key)
        p = f"{prefix}_{key}"
        cols += [F.schema_of_variant(m).alias(f"{p}_k"), F.try_variant_get(m, "$", "string").alias(f"{p}_s")]
    return df.select("*", *cols)


def projected(key: str, prefix: str = "_f") -> Member:
    return Member.projected(f"{prefix}_{key}")


def text(v: Column, key: str) -> Column:
    return Member.of(v, key).text()


def number(v: Column, key: str) -> Column:
    return Member.of(v, key).number()


def truthy(v: Column, key: str) -> Column:
    return Member.of(v, key).truthy()


def blank(v: Column, key: str) -> Column:
    return Member.of(v, key).blank()


def present(v: Column, key: str) -> Column:
    return member(v, key).isNotNull()


def kind(v: Column, key: str) -> Column:
    return F.schema_of_variant(member(v, key))


def is_finite(x: Column) -> Column:
    return F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False))


def round_half_up(x: Column) -> Column:
    """Rounding with halves going up, as forms round."""
    return F.floor(x + F.lit(0.5)).try_cast("bigint")
