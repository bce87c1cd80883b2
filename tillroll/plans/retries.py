"""Retries job steps after transient failures, such as a storage outage."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException

from tillroll.sources.locks import LostLockError

log = logging.getLogger(__name__)

# Retrying cannot fix an invalid query, a bad argument or a lost lock, so these fail fast.
_PERMANENT_ERRORS = (AnalysisException, LostLockError, TypeError, ValueError)


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed step and the delay between attempts."""

    retries: int = 3
    pause_seconds: float = 30.0

    def run[Result](self, description: str, step: Callable[[], Result]) -> Result:
        """Run an idempotent step, raising the last error once retries are exhausted."""
        for attempt in range(1, self.retries + 1):
            try:
                return step()
            except _PERMANENT_ERRORS:
                raise
            except Exception as error:
                log.warning(
                    "%s failed and gets retry %d: %s", description, attempt, error
                )
                time.sleep(self.pause_seconds)
        return step()


DEFAULT_RETRIES = RetryPolicy()
