"""Column names, feature sets and input schemas shared by every job."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

SEED = 42

# Sentinel in days_employed that means "not employed" rather than a duration.
NOT_EMPLOYED_SENTINEL = 365243

BASELINE_FEATURES = (
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "days_birth",
    "days_employed",
    "cnt_children",
    "cnt_fam_members",
)
FREQUENCY_FEATURES = ("pos_loan_count", "pos_total_months", "pos_loans_per_year")
PAYMENT_QUALITY_FEATURES = (
    "sk_dpd_mean",
    "sk_dpd_max",
    "sk_dpd_sum",
    "sk_dpd_def_mean",
    "sk_dpd_def_max",
    "sk_dpd_def_sum",
    "pos_ontime_pct",
)
RECENCY_FEATURES = ("pos_months_since_last", "pos_months_since_first")
LEDGER_FEATURES = FREQUENCY_FEATURES + PAYMENT_QUALITY_FEATURES + RECENCY_FEATURES
ENHANCED_FEATURES = (*BASELINE_FEATURES, *LEDGER_FEATURES, "propensity_score")
FEATURE_SETS = {"baseline": BASELINE_FEATURES, "enhanced": ENHANCED_FEATURES}

MODELS = ("Logistic", "DecisionTree", "RandomForest")

BUREAU_SCORES = ("bureau_score_a", "bureau_score_b", "bureau_score_c")

# Columns required by the study, mapped to their data types.
APPLICATION_COLUMNS = {
    "sk_id_curr": "bigint",
    "target": "int",
    **dict.fromkeys(BASELINE_FEATURES, "double"),
}
REQUEST_COLUMNS = {
    "request_id": "bigint",
    "sk_id_curr": "bigint",
    **dict.fromkeys(BASELINE_FEATURES, "double"),
}
LEDGER_COLUMNS = {
    "sk_id_prev": "bigint",
    "sk_id_curr": "bigint",
    "months_balance": "bigint",
    "sk_dpd": "bigint",
    "sk_dpd_def": "bigint",
}

# Full schemas for applications, ledger records and ledger updates.
APPLICATION_RECORD_COLUMNS = {
    **APPLICATION_COLUMNS,
    "branch_id": "bigint",
    "contract_type": "string",
    "income_type": "string",
    **dict.fromkeys(BUREAU_SCORES, "double"),
    "officer_note": "string",
}
LEDGER_RECORD_COLUMNS = {
    "sk_id_prev": "bigint",
    "sk_id_curr": "bigint",
    "months_balance": "bigint",
    "term_months": "int",
    "instalments_left": "int",
    "contract_status": "string",
    "sk_dpd": "bigint",
    "sk_dpd_def": "bigint",
}
UPDATE_COLUMNS = {
    "update_id": "bigint",
    **LEDGER_RECORD_COLUMNS,
    "posted_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format a name-to-type mapping as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def require_columns(df: DataFrame, required: Iterable[str], table: str) -> DataFrame:
    """Lower-case the column names of ``df``, raising an error that lists any missing columns."""
    lowercase_columns = [name.lower() for name in df.columns]
    missing_columns = [name for name in required if name not in lowercase_columns]
    if missing_columns:
        raise ValueError(
            f"{table} lacks required columns: {', '.join(missing_columns)}"
        )
    return df if lowercase_columns == df.columns else df.toDF(*lowercase_columns)
