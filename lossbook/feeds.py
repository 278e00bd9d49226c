"""Definitions of the six feeds: file patterns, cleaning logic and data quality rules."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, trim, upper, when

from lossbook.functions import parsing
from lossbook.operators.dedup import first_per_key

# Category values with special meaning in business logic.
UNKNOWN = "UNKNOWN"
SETTLED = "SETTLED"
ACTIVE = "ACTIVE"
HIGH_RISK = "HIGH"
RISK_CATEGORIES = (HIGH_RISK, "MEDIUM", "LOW")

# Lineage columns, listed in the sort precedence that defines arrival order.
# Archived rows have no source file: their line ids are unique across files.
LINEAGE_COLUMNS = ("arrived_at", "source_file", "line_id")


def get_arrival_order_columns(df: DataFrame) -> list[str]:
    """Return the columns that sort ``df`` by arrival. Rows that tie on them are duplicates."""
    return [name for name in LINEAGE_COLUMNS if name in df.columns]


@dataclass(frozen=True)
class Field:
    """A mapping from the source column ``raw`` to the cleaned column ``name``."""

    raw: str
    name: str
    convert: Callable[[Column], Column] | None = None
    default: str | int | None = None

    def converted(self) -> Column:
        """Return the converted value without applying the default."""
        return self.convert(col(self.raw)) if self.convert else col(self.raw)

    def cleaned(self) -> Column:
        """Return the converted value, replacing nulls with the default."""
        if self.default is None:
            return self.converted()
        # A wider integer literal would widen a decimal column.
        default_type = "string" if isinstance(self.default, str) else "tinyint"
        return coalesce(self.converted(), lit(self.default).cast(default_type))


@dataclass(frozen=True)
class ParsedField(Field):
    """A field that can fail to parse. Failures that match ``number_form`` are overflows."""

    number_form: str | None = None

    def problem(self) -> Column:
        """Return ``overflow`` or ``malformed`` if a non-null value fails to parse, else null."""
        text = col(self.raw)
        is_overflow = (
            parsing.matches_pattern(text, self.number_form)
            if self.number_form
            else lit(False)
        )
        error_type = when(is_overflow, "overflow").otherwise("malformed")
        return when(text.isNotNull() & self.converted().isNull(), error_type)


@dataclass(frozen=True)
class QualityRule:
    """A named quality check on one cleaned column. Failing rows are recorded, never dropped."""

    name: str
    column: str
    check: Callable[[Column], Column] = isnotnull

    def passes(self) -> Column:
        """Return whether a cleaned row passes the rule; a null result counts as a failure."""
        return coalesce(self.check(col(self.column)), lit(False))


@dataclass(frozen=True)
class Feed:
    """A source feed of one record type. All ``ids`` are required; the first is the primary key."""

    name: str
    file_patterns: tuple[str, ...]
    ids: tuple[str, ...]
    fields: tuple[Field, ...]
    value_rules: tuple[QualityRule, ...]
    extra_columns: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.ids[0]

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def raw_columns(self) -> list[str]:
        return [*self.ids, *(field.raw for field in self.fields)]

    @property
    def clean_columns(self) -> list[str]:
        return [*self.ids, *(field.name for field in self.fields)]

    @property
    def rules(self) -> list[QualityRule]:
        return [
            *(QualityRule(f"valid_{name}", name) for name in self.ids),
            *self.value_rules,
        ]

    def field(self, name: str) -> Field:
        """Return the field that produces the cleaned column ``name``."""
        return next(field for field in self.fields if field.name == name)

    def has_ids(self) -> Column:
        """Return whether all required ids of a raw row are non-null."""
        return reduce(and_, map(isnotnull, self.ids))

    def first_deliveries(self, raw_df: DataFrame) -> DataFrame:
        """Return the earliest raw row per key, ignoring rows with missing ids."""
        return first_per_key(
            raw_df.filter(self.has_ids()), [self.key], get_arrival_order_columns(raw_df)
        )

    def clean(self, raw_df: DataFrame, *extra_exprs: Column) -> DataFrame:
        """Drop rows with missing ids and select cleaned columns, ``extra_exprs`` and lineage."""
        fields = (field.cleaned().alias(field.name) for field in self.fields)
        return raw_df.filter(self.has_ids()).select(
            *self.ids, *fields, *extra_exprs, *get_arrival_order_columns(raw_df)
        )


def is_plausible_year(year: Column) -> Column:
    """Return whether a vehicle model year is within the accepted range."""
    return year.between(1900, 2030)


def _is_non_negative(amount: Column) -> Column:
    return amount >= 0


def _money_field(raw_column: str, precision: int) -> ParsedField:
    convert = partial(parsing.parse_money, precision=precision)
    return ParsedField(
        raw_column, f"{raw_column}_clean", convert, 0, parsing.DECIMAL_PATTERN
    )


# The file patterns include known upstream misspellings. The extra columns were added to the source
# schemas later; bronze publishes them and silver does not use them.
CLAIMS = Feed(
    name="claims",
    file_patterns=("claims",),
    ids=("claim_id", "policy_id"),
    fields=(
        _money_field("claim_amount", precision=12),
        Field("claim_status", "claim_status", default=UNKNOWN),
        ParsedField("claim_date", "claim_date_clean", parsing.parse_date),
    ),
    value_rules=(
        QualityRule("valid_claim_amount", "claim_amount_clean", _is_non_negative),
    ),
    extra_columns=("adjuster",),
)
CUSTOMERS = Feed(
    name="customers",
    file_patterns=("customers", "customrs"),
    ids=("customer_id",),
    fields=(
        Field("name", "name_clean", trim, UNKNOWN),
        Field("city", "city_clean", trim, UNKNOWN),
        Field("state", "state_clean", lambda state: upper(trim(state)), UNKNOWN),
        Field("risk_category", "risk_category", default="MEDIUM"),
    ),
    value_rules=(QualityRule("valid_name", "name_clean"),),
    extra_columns=("paperless",),
)
FNOL = Feed(
    name="fnol",
    file_patterns=("fnol",),
    ids=("event_id",),
    fields=(
        ParsedField("event_time", "event_time_clean", parsing.parse_day_first_time),
        Field("event_type", "event_type", default=UNKNOWN),
        Field("description", "description", default="NO DESCRIPTION"),
    ),
    value_rules=(QualityRule("valid_event_time", "event_time_clean"),),
    extra_columns=("people_involved",),
)
PAYMENTS = Feed(
    name="payments",
    file_patterns=("payments", "paymnts"),
    ids=("payment_id",),
    fields=(_money_field("amount", precision=10),),
    value_rules=(QualityRule("valid_amount", "amount_clean", _is_non_negative),),
    extra_columns=("paid_at",),
)
POLICIES = Feed(
    name="policies",
    file_patterns=("policies",),
    ids=("policy_id", "customer_id"),
    fields=(
        _money_field("premium_amount", precision=10),
        Field("status", "status", default=UNKNOWN),
        ParsedField("last_updated", "last_updated_clean", parsing.parse_timestamp),
    ),
    value_rules=(
        QualityRule("valid_premium", "premium_amount_clean", _is_non_negative),
    ),
    extra_columns=("renewal_date",),
)
VEHICLES = Feed(
    name="vehicles",
    file_patterns=("vehicles", "vehiclees"),
    ids=("vehicle_id",),
    fields=(
        Field("vehicle_type", "vehicle_type", default="OTHER"),
        Field("brand", "brand_clean", trim, UNKNOWN),
        Field("model", "model_clean", trim, UNKNOWN),
        ParsedField(
            "year", "year_clean", parsing.parse_int, 0, parsing.INTEGER_PATTERN
        ),
    ),
    value_rules=(
        QualityRule(
            "valid_year",
            "year_clean",
            lambda year: year.isNull() | is_plausible_year(year),
        ),
    ),
    extra_columns=("engine_litres",),
)

FEEDS = (CLAIMS, CUSTOMERS, FNOL, PAYMENTS, POLICIES, VEHICLES)
