"""Column names of the subscriber data model.

The subscriber snapshot has 21 columns: the key, 19 attributes and the churn label.
The change feed carries the same 20 non-key attributes plus change metadata.
"""

from pyspark.sql import types as T

KEY = "customerID"
LABEL = "Churn"

# The 21 subscriber columns, in table order.
SUBSCRIBER_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges", "Churn",
]

# The 20 attributes a change carries (all subscriber columns but the key).
ATTRIBUTE_COLUMNS = SUBSCRIBER_COLUMNS[1:]

# Numeric inputs of the scoring model, in feature-vector order.
NUMERIC_FEATURES = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]

# Text columns used as categorical features by the scoring model: every text
# column except the key and the label, in table order.
TEXT_FEATURES = [
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines",
    "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
    "PaperlessBilling", "PaymentMethod",
]

# Inputs of the tuned, class-balanced model.
TUNED_NUMERIC = ["tenure", "MonthlyCharges", "TotalCharges", "SeniorCitizen"]
TUNED_CATEGORICAL = ["Contract", "PaymentMethod", "InternetService", "gender", "Partner", "Dependents"]

# Service and billing options analysed for churn by level.
SERVICE_COLUMNS = [
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "PaperlessBilling",
]

LONG_COLUMNS = {"SeniorCitizen", "tenure"}
DOUBLE_COLUMNS = {"MonthlyCharges"}


def subscriber_schema() -> T.StructType:
    """Spark schema of the subscriber snapshot as delivered (TotalCharges is text)."""
    fields = []
    for name in SUBSCRIBER_COLUMNS:
        if name in LONG_COLUMNS:
            dtype = T.LongType()
        elif name in DOUBLE_COLUMNS:
            dtype = T.DoubleType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def change_schema() -> T.StructType:
    """Spark schema of the subscriber change feed."""
    head = [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("customerID", T.StringType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
    return T.StructType(head + [f for f in subscriber_schema().fields if f.name != KEY])
