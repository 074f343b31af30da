"""Record layout, category levels and feature names of the patient preset."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields of a record, in the order the web form and the service use.
RECORD_FIELDS = [
    "id", "gender", "age", "hypertension", "heart_disease", "ever_married",
    "work_type", "Residence_type", "avg_glucose_level", "bmi", "smoking_status",
]

# Text columns that are one-hot encoded, in table order.
TEXT_COLUMNS = ["gender", "ever_married", "work_type", "Residence_type", "smoking_status"]

# Numeric model inputs that come first in the feature layout.
NUMERIC_FEATURES = [
    "age", "hypertension", "heart_disease", "avg_glucose_level", "bmi",
    "age_bmi", "age_hypertension",
]

# Numeric fields read from text in requests and forms.
NUMERIC_FIELDS = ["age", "hypertension", "heart_disease", "avg_glucose_level", "bmi"]

# Fields that the model cannot do without (bmi is imputed instead).
REQUIRED_NUMBERS = ["age", "hypertension", "heart_disease", "avg_glucose_level"]

# Allowed values of the form's select fields, exact case.
FORM_LEVELS = {
    "gender": ["Female", "Male", "Other"],
    "hypertension": ["0", "1"],
    "heart_disease": ["0", "1"],
    "ever_married": ["No", "Yes"],
    "work_type": ["children", "Govt_job", "Never_worked", "Private", "Self-employed"],
    "Residence_type": ["Rural", "Urban"],
    "smoking_status": ["formerly smoked", "never smoked", "smokes", "Unknown"],
}

# Level order of the service's fixed 19-slot fallback vector.
FIXED_VOCAB_GENDER = ["Female", "Male", "Other"]
FIXED_VOCAB_WORK = ["children", "Govt_job", "Never_worked", "Private", "Self-employed"]
FIXED_VOCAB_SMOKING = ["formerly smoked", "never smoked", "smokes", "Unknown"]

# Text read as missing by the CSV reader (the pandas default missing-value tokens).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("hypertension", T.IntegerType()),
    T.StructField("heart_disease", T.IntegerType()),
    T.StructField("ever_married", T.StringType()),
    T.StructField("work_type", T.StringType()),
    T.StructField("Residence_type", T.StringType()),
    T.StructField("avg_glucose_level", T.DoubleType()),
    T.StructField("bmi", T.DoubleType()),
    T.StructField("smoking_status", T.StringType()),
])

LABELLED_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("stroke", T.IntegerType())])

# Display names of the label values in the class chart.
CLASS_NAMES = {0: "No Stroke", 1: "Stroke"}

# Settings of the training workflow.
TEST_FRACTION = 0.2
SPLIT_SEED = 42
SMOTE_K = 5
DEFAULT_THRESHOLD = 0.5
