"""Labels with a special meaning in crash reports. All matches are exact and case-sensitive."""

# Strings that spreadsheets and data tools write for a missing value.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Labels that officers enter instead of a real value. The last has two spaces after OTHER.
PLACEHOLDER_LABELS = (
    "UNKNOWN",
    "NOT REPORTED",
    "INVALID VALUE",
    "OTHER  (EXPLAIN IN NARRATIVE)",
)

# Generic and column-specific labels that mean the value is unknown.
NOT_AVAILABLE = "NA"
UNKNOWN_LABELS = ("NA", "UNKNOWN")
UNINFORMATIVE_LABELS = ("", "NA", "UNKNOWN", "NOT REPORTED", "INVALID VALUE")
UNKNOWN_BODY_STYLES = ("NA", "NOT REPORTED", "UNKNOWN", "OTHER  (EXPLAIN IN NARRATIVE)")
UNKNOWN_DAMAGE_SCALES = ("NA", "INVALID VALUE")

# Labels that mean no value applies.
NO_ENTRY_LABELS = ("NA", "NONE")
NO_LICENCE_CONDITION = ("NA", "NONE", "UNKNOWN")

# Licence types that allow driving unaccompanied.
FULL_LICENCES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")

# Person-level injury severity labels.
KILLED = "KILLED"
SERIOUSLY_INJURED = "SERIOUS INJURY"
INJURY_LABELS = ("MINOR INJURY", SERIOUSLY_INJURED)
