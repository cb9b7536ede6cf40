"""Names and value lists that define the survey's data model."""

from __future__ import annotations

YEARS = (2020, 2021, 2022, 2023, 2024)

# Identifier columns: never cleaned, never model inputs.
ID_COLUMNS = ("interview_key", "assignment_id")
PERIOD = "year"
LABEL = "qty_sold_milk"
DISTRICT = "dzongkhag"
AREA = "area"

# The eight Yes/No answers of the form, in table order.
ANSWERS = (
    "ai_services_used",
    "prod_yesno",
    "beehives_yesno",
    "meat_yesno",
    "calf_y_n_brown_swiss_cross",
    "calf_y_n_doeb",
    "calf_y_n_mithun",
    "calf_y_n_jatsha",
)
# The ten categorical inputs of the prediction form.
FORM_CATEGORIES = (DISTRICT, AREA) + ANSWERS

# Tokens that mean "no value" in a text column (compared exactly).
MISSING_TOKENS = ("", "null")
UNKNOWN = "unknown"

# Old district spellings and their current names.
DISTRICT_RESPELLINGS = {
    "Monggar": "Mongar",
    "Pema Gatshel": "Pemagatshel",
    "Trashi Yangtse": "Trashiyangtse",
    "Lhuentse": "Lhuntse",
}

AREA_VALUES = ("Rural", "Urban", UNKNOWN)
ANSWER_VALUES = ("Yes", "No", UNKNOWN)

# Numeric columns whose names carry the animal of a death count.
DEATH_PREFIX = "no_death_"
