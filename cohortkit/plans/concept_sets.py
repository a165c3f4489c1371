"""Named concept sets: which feature columns exist and which concepts feed them.

The `concept_set` table says which concepts feed which set. Condition and
drug sets match events by concept name, observation sets by concept id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHER_CONDITION = "other_cond"
OTHER_DRUG = "other_drug"


# Feature columns of each domain, in output order: the named concept sets of
# the cohort feature tables.
CONDITION_SETS = [
    "allergic_rhinitis_cond", "anemia_cond", "anxiety_disorder_cond", "asthma_cond",
    "atrial_fibrillation_cond", "brain_injury_cond", "chest_pain_cond", "cough_cond",
    "covid_cond", "deformity_of_foot_cond", "depressive_disorder_cond", "dizziness_cond",
    "dyspnea_cond", "fatigue_cond", "fever_cond", "headache_cond", "hernia_cond",
    "hypertension_cond", "insomnia_cond", "joint_effusion_cond", "loss_of_smell_cond",
    "loss_of_taste_cond", "migraine_cond",
]
DRUG_SETS = [
    "acetaminophen_drug", "ibuprofen_drug", "dexamethasone_drug", "prednisone_drug",
    "enoxaparin_drug", "heparin_drug", "azithromycin_drug", "amoxicillin_drug", "albuterol_drug",
    "fluticasone_drug", "metformin_drug", "lisinopril_drug", "atorvastatin_drug",
    "remdesivir_drug", "ondansetron_drug", "famotidine_drug", "melatonin_drug", "cetirizine_drug",
]
OBSERVATION_SETS = [
    "obs_tobacco_smoking_status", "obs_alcohol_intake", "obs_pain_severity_score",
    "obs_body_mass_index", "obs_history_of_travel", "obs_exposure_to_infectious",
    "obs_housing_status", "obs_employment_status", "obs_oxygen_saturation_category",
    "obs_fall_risk_assessment", "obs_vaccination_status", "obs_sleep_quality",
    "obs_physical_activity_level", "obs_dietary_habit", "obs_family_history_of",
    "obs_mobility_assessment", "obs_cognitive_status", "obs_marital_status",
    "obs_education_level", "obs_long_term_care", "obs_contact_with_confirmed",
    "obs_symptom_onset_reported", "obs_shortness_of_breath", "obs_self_reported_fatigue",
    "obs_anosmia_reported", "obs_home_oxygen_use", "obs_ventilator_dependence",
    "obs_dialysis_dependence", "obs_pregnancy_status", "obs_blood_donor_status",
    "obs_occupational_exposure",
]
DOMAIN_SETS = {"Condition": CONDITION_SETS, "Drug": DRUG_SETS, "Observation": OBSERVATION_SETS}


def set_names(concept_set: DataFrame, domain: str) -> list[str]:
    """Feature columns of `domain`: the known sets in their fixed order, then
    any further set names the table defines for the domain, sorted.

    A known set absent from the table is still a column (all zeros). Only the
    distinct set names reach the driver: their number is that of the
    specification, not of the data.
    """
    known = DOMAIN_SETS.get(domain, [])
    found = [r.set_name for r in concept_set.where(F.col("domain_id") == domain)
             .select("set_name").distinct().collect()]
    return known + sorted(n for n in found if n not in known)


def set_map(concept_set: DataFrame, domain: str, by: str) -> DataFrame:
    """(match_value, set_name) rows of `domain`; `by` is 'name' or 'id'."""
    column = {"name": "concept_name", "id": "concept_id"}[by]
    return (concept_set.where(F.col("domain_id") == domain)
            .select(F.col(column).alias("match_value"), "set_name"))
