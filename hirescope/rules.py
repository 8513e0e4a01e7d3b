"""Keyword rule tables used by the classifiers, as plain data.

Each rule set is an ordered list of ``(label, keywords)``; the first rule
with any keyword present wins.  The order matters and is part of each
rule set's definition, so the values are listed verbatim and in rule order.
Every classifier takes its table as a parameter with these as defaults.
"""

INTERN_LABEL = "Internship / Graduate"

# Job type from the lower-cased title (substring match).
JOB_TYPE_RULES = [
    (INTERN_LABEL, ["intern", "internship", "graduate", "grad", "placement"]),
    ("Data Scientist", ["scientist", "science"]),
    ("Data Engineer", ["engineer", "engineering"]),
    ("BI / Visualisation", ["bi ", "business intelligence", "power bi", "tableau"]),
    ("Data Analyst", ["analyst"]),
]
JOB_TYPE_OTHER = "Other"
JOB_TYPES = [label for label, _ in JOB_TYPE_RULES] + [JOB_TYPE_OTHER]

# Seniority from the lower-cased title (substring match).
SENIORITY_RULES = [
    ("Junior / Entry", ["intern", "internship", "junior", "graduate", "entry", "jr", "placement"]),
    ("Senior", ["senior", "sr.", "lead", "principal", "head", "staff"]),
    ("Manager / Director", ["manager", "director", "vp", "chief"]),
]
SENIORITY_OTHER = "Mid-Level"
SENIORITIES = [label for label, _ in SENIORITY_RULES] + [SENIORITY_OTHER]
SENIOR_LABEL = "Senior"
JUNIOR_LABEL = "Junior / Entry"

# Salary text is kept when the lower-cased text holds any of these markers.
SALARY_MARKERS = ["€", "£", "k", "per", "year", "annual", "000"]
# Stripped salary texts that mean "no salary given".
SALARY_BLANKS = ["Not specified", "nan", ""]
NO_SALARY = "Not specified"

# Location buckets of the location share report (ASCII case-insensitive).
CITY_RULES = [
    ("Dublin", ["dublin"]),
    ("Cork", ["cork"]),
    ("Limerick", ["limerick"]),
    ("Galway", ["galway"]),
    ("Remote", ["remote"]),
    ("Hybrid / Flexible", ["hybrid"]),
]
CITY_OTHER = "Other / Not Specified"

# Location buckets of the dashboard chart (full Unicode lower case).
CITY_DETAILED_RULES = [
    ("Dublin", ["dublin"]),
    ("Cork", ["cork"]),
    ("Limerick", ["limerick"]),
    ("Galway", ["galway"]),
    ("Waterford", ["waterford"]),
    ("Remote", ["remote"]),
    ("Hybrid", ["hybrid"]),
]
CITY_DETAILED_OTHER = "Other"
CITY_DETAILED_MISSING = "Not Specified"

# Work model from title and summary (ASCII case-insensitive).
WORK_MODEL_RULES = [
    ("Remote", ["remote"]),
    ("Hybrid", ["hybrid"]),
]
WORK_MODEL_OTHER = "On-site / Not Specified"

# Skill vocabulary, in output order.
SKILLS = [
    "python", "sql", "power bi", "tableau", "excel",
    "machine learning", "azure", "aws", "gcp", "dbt",
    "airflow", "pandas", "scikit-learn", "tensorflow",
    "pytorch", "snowflake", "databricks", "spark",
]

# Defaults for missing values filled during cleaning.
DEFAULT_COMPANY = "Not specified"
DEFAULT_LOCATION = "Ireland"

# Board names and the origin prefixed to their relative links.
BOARD_A = "NetCards"
BOARD_B = "VacancyHub.example"
URL_BASES = {BOARD_B: "https://www.vacancyhub.example"}
