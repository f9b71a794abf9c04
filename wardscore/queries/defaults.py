"""Default parameters for the built-in queries. Values are fixed so that results are reproducible."""

from datetime import date, datetime

from wardscore.jobs.run import Run

RUN = Run.at(datetime(2024, 9, 1))

STATE = "VA"
AS_OF_TIMESTAMP = datetime(2023, 11, 7, 3)
FEATURE_DATES = (date(2023, 7, 1), date(2024, 1, 1), date(2024, 7, 1))

# Queries that update an existing table split the load history at these timestamps.
YEAR_END = datetime(2024, 1, 1)
LAST_CORRECTION = datetime(2024, 5, 1)
CUTOFFS = (YEAR_END, LAST_CORRECTION)

# Streaming queries split their input into this many batches and restart after each one.
NUM_ARRIVAL_BATCHES = 3

QUESTIONS = (
    "Where in Virginia do heart attack patients fare best?",
    "Which rural hospitals in Texas have the shortest emergency waits?",
    "Which investor-owned hospitals have the most readmissions?",
    "What are the cleanest hospitals in California with good sepsis care?",
)
