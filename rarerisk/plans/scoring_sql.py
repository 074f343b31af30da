"""SQL statements stating what the feature and scoring jobs return, as checks.

They compute the same features with plain SQL over the same tables (the
network as nested list sums), so a query can be compared with them row by row.
"""

from __future__ import annotations

from rarerisk.schema import FORM_LEVELS, TEXT_COLUMNS

_NAN = "CAST({c} AS VARCHAR) IN ('nan', '-nan')"


def _kept_levels() -> list[tuple[str, str]]:
    return [(c, level) for c in TEXT_COLUMNS for level in sorted(FORM_LEVELS[c])[1:]]


def _median(table: str) -> str:
    return f"(SELECT median(bmi) FILTER (WHERE NOT {_NAN.format(c='bmi')}) FROM {table})"


def _features(table: str, bmi: str, drop_table_minimum: bool) -> str:
    """The 18 unscaled features as a list, in the trained order."""
    parts = ["age", "hypertension", "heart_disease", "avg_glucose_level", bmi, f"age * {bmi}", "age * hypertension"]
    for c, level in _kept_levels():
        hit = f"{c} = '{level}'"
        if drop_table_minimum:
            hit += f" AND '{level}' <> (SELECT min({c}) FROM {table})"
        parts.append(f"CAST(coalesce({hit}, false) AS DOUBLE)")
    return "[" + ", ".join(f"CAST({p} AS DOUBLE)" for p in parts) + "]"


def _filled(table: str) -> str:
    nan = _NAN.format(c="bmi")
    return f"(CASE WHEN bmi IS NULL OR {nan} THEN {_median(table)} ELSE bmi END)"


def _scaled(features: str) -> str:
    return (f"list_transform(range(1, 19), lambda i: ({features})[i] * 1.0e0)")


SCALER = "(SELECT list(mean ORDER BY position) AS mu, list(scale ORDER BY position) AS sd FROM scaler_stats)"


def _network(x: str) -> str:
    """Nested SQL for the four layers of model_layers applied to list ``x``."""
    return f"""
l AS (SELECT max(CASE WHEN layer = 0 THEN weights END) AS w0, max(CASE WHEN layer = 0 THEN bias END) AS b0,
             max(CASE WHEN layer = 1 THEN weights END) AS w1, max(CASE WHEN layer = 1 THEN bias END) AS b1,
             max(CASE WHEN layer = 2 THEN weights END) AS w2, max(CASE WHEN layer = 2 THEN bias END) AS b2,
             max(CASE WHEN layer = 3 THEN weights END) AS w3, max(CASE WHEN layer = 3 THEN bias END) AS b3
      FROM model_layers),
h1 AS (SELECT s.*, l.*, list_transform(range(1, 129), lambda j: greatest(0, b0[j] + list_sum(list_transform(range(1, 19),
         lambda i: {x}[i] * w0[(i - 1) * 128 + j])))) AS h FROM s, l),
h2 AS (SELECT h1.* EXCLUDE (h), list_transform(range(1, 65), lambda j: greatest(0, b1[j] + list_sum(list_transform(
         range(1, 129), lambda i: h[i] * w1[(i - 1) * 64 + j])))) AS h FROM h1),
h3 AS (SELECT h2.* EXCLUDE (h), list_transform(range(1, 33), lambda j: greatest(0, b2[j] + list_sum(list_transform(
         range(1, 65), lambda i: h[i] * w2[(i - 1) * 32 + j])))) AS h FROM h2),
p AS (SELECT h3.*, 1 / (1 + exp(-(b3[1] + list_sum(list_transform(range(1, 33), lambda i: h[i] * w3[i]))))) AS probability
      FROM h3)
"""


def _scored(table: str, drop_table_minimum: bool, extra: str = "") -> str:
    feats = _features(table, _filled(table), drop_table_minimum)
    return f"""
WITH f AS (SELECT id{extra}, {feats} AS x FROM {table}),
s AS (SELECT f.*, list_transform(range(1, 19), lambda i: (x[i] - mu[i]) / sd[i]) AS z FROM f, {SCALER} sc),
{_network('z')}"""


PREPARE_TRAINING_FEATURES_SQL = (
    f"SELECT id, stroke, {_features('patient_records', _filled('patient_records'), False)} AS features "
    "FROM patient_records")


def _scaler_fit_sql() -> str:
    names = ["age", "hypertension", "heart_disease", "avg_glucose_level", "bmi", "age_bmi", "age_hypertension"]
    names += [f"{c}_{level}" for c, level in _kept_levels()]
    unions = []
    for i, n in enumerate(names):
        v = f"x[{i + 1}]"
        unions.append(f"SELECT {i} AS position, '{n}' AS feature, avg({v}) AS mean, "
                      f"CASE WHEN stddev_pop({v}) = 0 THEN 1.0e0 ELSE stddev_pop({v}) END AS scale FROM f")
    return f"WITH f AS (SELECT features AS x FROM ({PREPARE_TRAINING_FEATURES_SQL})) " + " UNION ALL ".join(unions)


SCALER_FIT_SQL = _scaler_fit_sql()

ALIGN_TO_FEATURES_SQL = (
    f"SELECT id, {_features('scoring_records', _filled('scoring_records'), True)} AS features FROM scoring_records")

ONE_HOT_ENCODE_SQL = (
    "SELECT id, [" + ", ".join(f"CAST(coalesce({c} = '{level}', false) AS DOUBLE)" for c, level in _kept_levels())
    + "] AS indicators FROM scoring_records")

SCALER_TRANSFORM_SQL = f"""
WITH f AS (SELECT id, {_features('scoring_records', "(CASE WHEN " + _NAN.format(c='bmi') + " THEN NULL ELSE bmi END)",
                                 False)} AS x FROM scoring_records)
SELECT id, list_transform(range(1, 19), lambda i: (x[i] - mu[i]) / sd[i]) AS scaled FROM f, {SCALER} sc
"""


def _fixed_vocab_sql() -> str:
    ws = "'^[\\t\\n\\x0B\\f\\r  ]+|[\\t\\n\\x0B\\f\\r  ]+$'"
    married = f"CAST(lower(regexp_replace(ever_married, {ws}, '', 'g')) IN ('yes', 'y', 'true', '1') AS DOUBLE)"
    urban = f"CAST(lower(regexp_replace(Residence_type, {ws}, '', 'g')) = 'urban' AS DOUBLE)"
    slots = [f"CAST(coalesce(gender = '{v}', false) AS DOUBLE)" for v in ("Female", "Male", "Other")]
    slots += ["coalesce(age, 0)", "coalesce(hypertension, 0)", "coalesce(heart_disease, 0)", married]
    slots += [f"CAST(coalesce(work_type = '{v}', false) AS DOUBLE)"
              for v in ("children", "Govt_job", "Never_worked", "Private", "Self-employed")]
    slots += [urban, "coalesce(avg_glucose_level, 0)", f"coalesce({_filled('scoring_records')}, 0)"]
    slots += [f"CAST(coalesce(smoking_status = '{v}', false) AS DOUBLE)"
              for v in ("formerly smoked", "never smoked", "smokes", "Unknown")]
    return "SELECT id, [" + ", ".join(f"CAST({s} AS DOUBLE)" for s in slots) + "] AS vector FROM scoring_records"


FIXED_VOCAB_VECTOR_SQL = _fixed_vocab_sql()

MLP_PREDICT_SQL = _scored("patient_records", False, ", stroke") + "SELECT id, stroke, probability FROM p"

BATCH_SCORE_SUBMISSION_SQL = _scored("scoring_records", True) + (
    "SELECT id, probability, CASE WHEN probability >= 0.5 THEN 1 ELSE 0 END AS stroke FROM p")

FLAG_AND_BAND_RECORDS_SQL = _scored("scoring_records", False) + """
SELECT id, probability, CASE WHEN probability >= 0.5 THEN 1 ELSE 0 END AS label,
       CASE WHEN probability * 100 < 40 THEN 'green' WHEN probability * 100 < 60 THEN 'orange' ELSE 'red' END AS band,
       CAST(CAST(floor(probability * 100 + 0.5) AS BIGINT) AS VARCHAR) || '%' AS percent
FROM p
"""

LOAD_MODEL_BUNDLE_SQL = """
WITH l AS (SELECT layer, n_in, n_out, activation, CAST(len(weights) AS INTEGER) AS n_weights,
                  CAST(len(bias) AS INTEGER) AS n_bias,
                  lag(n_out) OVER (ORDER BY layer) AS prev_out,
                  row_number() OVER (ORDER BY layer) AS first_rank,
                  row_number() OVER (ORDER BY layer DESC) AS last_rank
           FROM model_layers),
s AS (SELECT count(*) AS n, count(DISTINCT position) = count(*) AND min(position) = 0 AND max(position) = count(*) - 1
             AND bool_and(scale > 0) AND count(DISTINCT feature) = count(*) AS ok FROM scaler_stats)
SELECT layer, n_in, n_out, activation, n_weights, n_bias,
       coalesce(n_weights = n_in * n_out AND n_bias = n_out AND activation IN ('relu', 'sigmoid')
         AND (CASE WHEN first_rank = 1 THEN n_in = (SELECT n FROM s) ELSE n_in = prev_out END)
         AND (CASE WHEN last_rank = 1 THEN n_out = 1 AND activation = 'sigmoid' ELSE true END), false)
         AND (SELECT ok FROM s) AS ok
FROM l
"""
