"""Feature view, feature service and file layout definitions for the lender's feature store."""

from __future__ import annotations

from datetime import timedelta

from riskloom.sources.feature_files import STRICT_NUMBER, FileLayout
from riskloom.sources.raw_tables import APPLICANT_KEY, LABEL
from riskloom.store.views import FeatureView

APPLICANT_TTL = timedelta(days=3650)

APPLICANT_SNAPSHOTS = FeatureView(
    name="applicant_snapshots",
    keys=(APPLICANT_KEY,),
    fields={
        LABEL: "Int32",
        "flag_own_car": "Int32",
        "flag_own_realty": "Int32",
        "cnt_children": "Int32",
        "amt_income_total": "Float64",
        "amt_credit": "Float64",
        "days_birth": "Int32",
        "ext_source_1": "Float64",
        "ext_source_2": "Float64",
        "ext_source_3": "Float64",
    },
    ttl=APPLICANT_TTL,
    ties_are_copies=True,
)

# A subset of the snapshot fields, using the compact types expected by a serving system.
APPLICANT_SUMMARY = FeatureView(
    name="applicant_summary",
    keys=(APPLICANT_KEY,),
    fields={
        LABEL: "Int32",
        "flag_own_car": "Int32",
        "days_birth": "Int64",
        "cnt_children": "Float32",
        "amt_income_total": "Float32",
        "ext_source_2": "Float32",
    },
    ttl=APPLICANT_TTL,
    ties_are_copies=True,
)

DRIVER_HOURLY_STATS = FeatureView(
    name="driver_hourly_stats",
    keys=("driver_id",),
    fields={"conv_rate": "Float32", "acc_rate": "Float32", "avg_daily_trips": "Int64"},
    ttl=timedelta(days=7),
)

# Each service lists the features one model consumes, as view names or ``view:field`` references.
SERVICES = {
    "applicant_details": ("applicant_snapshots",),
    "driver_activity": ("driver_hourly_stats",),
    "driver_credit": (
        "driver_hourly_stats:conv_rate",
        "driver_hourly_stats:avg_daily_trips",
        "applicant_snapshots:target",
        "applicant_snapshots:flag_own_car",
        "applicant_snapshots:flag_own_realty",
    ),
}

# Expected header of incoming feature files.
DELIVERY_LAYOUT = FileLayout.from_header(
    ",index,SK_ID_CURR,TARGET,CODE_GENDER,AMT_INCOME_TOTAL,AMT_CREDIT,DAYS_BIRTH,DAYS_EMPLOYED,"
    "EXT_SOURCE_1,EXT_SOURCE_2,EXT_SOURCE_3,NEW_PHONE_TO_BIRTH_RATIO_EMPLOYER,"
    '"NAME_TYPE_SUITE_Friend, colleague",NAME_HOUSING_TYPE_Pied-à-terre,'
    "BURO_CREDIT_TYPE_Overdraft (agreed)_MEAN,PREV_APP_CREDIT_PERC_MAX,"
    "REFUSED_APP_CREDIT_PERC_MAX,INSTAL_PAYMENT_PERC_MAX,INSTAL_PAYMENT_PERC_MIN",
    number=STRICT_NUMBER,
    positional=True,
)

# Ratio features that can be infinite. Typed as floats even if a batch contains only integers.
RATIO_FEATURES = (
    "new_phone_to_birth_ratio_employer",
    "prev_app_credit_perc_max",
    "refused_app_credit_perc_max",
    "instal_payment_perc_max",
    "instal_payment_perc_min",
)
