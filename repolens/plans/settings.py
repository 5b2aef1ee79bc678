"""Default parameters of the standard jobs: the snapshot and the study design.

Every job takes these as keyword arguments; the values here are only defaults.
"""

from datetime import datetime

# The snapshot's "now": activity windows are counted back from it.
SNAPSHOT = datetime(2017, 7, 1, 0, 0, 0)
# Accounts always added to the active subset and the cohort, whatever their flags.
PINNED_USERS = (3, 4, 5)
# Language that marks a repository as in scope (compared ignoring case).
LANGUAGE = "python"
# Seed of every random draw (samples, splits, folds, model initialisation).
SEED = 42
# Size of the engaged-user sample.
SAMPLE_SIZE = 50_000
# A (committer, repository) count must exceed this to become a rating.
COMMIT_THRESHOLD = 5
