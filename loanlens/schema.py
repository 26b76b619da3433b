"""Declared schemas of the lending tables and the model feature sets."""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "string": T.StringType(), "double": T.DoubleType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "smallint": T.ShortType(), "date": T.DateType(), "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(), "boolean": T.BooleanType(), "array<double>": T.ArrayType(T.DoubleType()),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        p, s = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(p), int(s))
    return _SIMPLE[name]


def _struct(spec: str) -> T.StructType:
    """Build a schema from "name type, ..." text without needing a session."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec):
        name, dtype = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(dtype.strip()), True))
    return T.StructType(fields)


# Flat loan extract as exported from the source workbooks (31 columns).
LOAN_BOOK = _struct(
    "client_ID string, person_age double, person_income double, person_home_ownership string, "
    "person_emp_length double, loan_intent string, loan_grade string, loan_amnt double, "
    "loan_int_rate double, loan_status int, loan_percent_income double, loan_to_income_ratio double, "
    "cb_person_default_on_file string, cb_person_cred_hist_length int, gender string, "
    "marital_status string, education_level string, employment_type string, country string, "
    "state string, city string, city_latitude double, city_longitude double, loan_term_months int, "
    "other_debt double, debt_to_income_ratio double, open_accounts int, "
    "credit_utilization_ratio double, past_delinquencies int, source_file string, source_row int"
)

CITIES = _struct(
    "city_id bigint, country string, state string, city string, latitude decimal(9,6), longitude decimal(9,6)"
)

CUSTOMERS = _struct(
    "client_id string, age smallint, income decimal(14,2), home_ownership string, emp_length decimal(5,2), "
    "gender string, marital_status string, education_level string, employment_type string, "
    "city_id bigint, created_at timestamp_ntz"
)

CREDIT_BUREAU = _struct(
    "client_id string, default_on_file string, cred_hist_length smallint, open_accounts smallint, "
    "credit_utilization_ratio decimal(5,4), past_delinquencies smallint"
)

LOANS = _struct(
    "loan_id bigint, application_ref string, client_id string, loan_intent string, loan_grade string, "
    "loan_amnt decimal(14,2), loan_int_rate decimal(5,2), loan_term_months smallint, loan_status smallint, "
    "loan_percent_income decimal(6,4), other_debt decimal(14,2), debt_to_income_ratio decimal(6,4), "
    "loan_date date, data_source string, created_at timestamp_ntz"
)

APPLICATIONS = _struct(
    "batch_id string, seq bigint, received_at timestamp, application_date date, client_id string, "
    "loan_intent string, loan_grade string, loan_amnt double, loan_int_rate double, loan_term_months int, "
    "loan_percent_income double, other_debt double, debt_to_income_ratio double"
)

APPLICATION_FORMS = _struct(
    "form_id bigint, submitted_at timestamp, loan_amnt double, loan_percent_income double, "
    "debt_to_income_ratio double, age int, income double, emp_length double, cred_hist_length int, "
    "credit_utilization_ratio double, past_delinquencies int, loan_term_months int, other_debt double, "
    "open_accounts int, loan_intent string, home_ownership string, default_on_file string, country string, "
    "education_level string, employment_type string"
)

MODEL_SLOTS = _struct("model_version string, slot int, feature string, field string, category string")

SCORE_LOG = _struct(
    "loan_id bigint, model_version string, scored_at timestamp, score double, base_value double, "
    "contributions array<double>"
)

TABLES = {
    "loan_book": LOAN_BOOK,
    "cities": CITIES,
    "customers": CUSTOMERS,
    "credit_bureau": CREDIT_BUREAU,
    "loans": LOANS,
    "applications": APPLICATIONS,
    "application_forms": APPLICATION_FORMS,
    "model_slots": MODEL_SLOTS,
    "score_log": SCORE_LOG,
}

# The modelling view's columns in view order: when a value is known, and whether it is a number or a category.
# "applying" values come with an application, "pricing" values only with the priced loan; no model reads the others.
ML_FEATURE_ROLES = {
    "loan_id": ("key", "number"),
    "client_id": ("key", "text"),
    "loan_intent": ("applying", "category"),
    "loan_grade": ("pricing", "category"),
    "loan_amnt": ("applying", "number"),
    "loan_int_rate": ("pricing", "number"),
    "loan_percent_income": ("applying", "number"),
    "debt_to_income_ratio": ("applying", "number"),
    "loan_status": ("label", "number"),
    "age": ("applying", "number"),
    "income": ("applying", "number"),
    "home_ownership": ("applying", "category"),
    "emp_length": ("applying", "number"),
    "default_on_file": ("applying", "category"),
    "cred_hist_length": ("applying", "number"),
    "credit_utilization_ratio": ("applying", "number"),
    "past_delinquencies": ("applying", "number"),
    "country": ("applying", "category"),
    "loan_term_months": ("applying", "number"),
    "other_debt": ("applying", "number"),
    "gender": ("protected", "category"),
    "marital_status": ("protected", "category"),
    "education_level": ("applying", "category"),
    "employment_type": ("applying", "category"),
    "open_accounts": ("applying", "number"),
}
ML_FEATURE_COLUMNS = list(ML_FEATURE_ROLES)
CATEGORICAL_COLUMNS = [c for c, (_, kind) in ML_FEATURE_ROLES.items() if kind == "category"]

# The roles each feature set reads, in the slot order of its models.
FEATURE_SETS = {"at_application": ("applying",), "portfolio": ("applying", "pricing")}


def model_inputs(feature_set: str) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Numeric and categorical inputs of a feature set, in the slot order of its models."""
    if feature_set not in FEATURE_SETS:
        raise ValueError(f"unknown feature set {feature_set!r}; known: {', '.join(FEATURE_SETS)}")
    wanted = [(role, kind) for kind in ("number", "category") for role in FEATURE_SETS[feature_set]]
    picked = {w: tuple(c for c, r in ML_FEATURE_ROLES.items() if r == w) for w in wanted}
    numbers, categories = (sum((cols for (_, k), cols in picked.items() if k == kind), ()) for kind in ("number", "category"))
    return numbers, categories


APPLICATION_NUMERICS, APPLICATION_CATEGORICALS = model_inputs("at_application")
