"""Publish results from the source tables in ``data_dir``, then read back and return the output.

Without an ``output`` location, jobs perform a dry run that writes to a scratch folder.
"""

from collections.abc import Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterspan.plans.availability.plan import build_plan
from rosterspan.plans.availability.queries import RUN_DATE
from rosterspan.plans.availability.runs import Run, date_range
from rosterspan.rules import DEFAULT_RULES, Rules
from rosterspan.session import run_concurrently
from rosterspan.sources.tables import Tables
from rosterspan.storage import create_scratch_folder

BACKFILL_DATES = tuple(date_range(date(2024, 3, 7), date(2024, 3, 12)))
