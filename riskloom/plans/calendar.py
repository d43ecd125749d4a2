"""Fixed timestamps that make the results of the predefined queries reproducible."""

from datetime import datetime

LOAD_TIME = datetime(2022, 12, 7, 12, 33, 20)

TRAINING_CUTOFF = datetime(2023, 1, 1)
SCORING_CUTOFF = datetime(2024, 1, 1)
SCORING_TIME = datetime(2025, 1, 1)

# Midnight cutoffs for the last two weeks of the hourly driver stats.
WEEK_ENDS = (datetime(2021, 4, 19), datetime(2021, 4, 26))
