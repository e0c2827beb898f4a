"""Retries for pipeline steps. Steps commit atomically, so a retry never duplicates rows."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries and the initial delay for exponential backoff."""

    retries: int = 2
    pause_seconds: float = 5.0

    def run[R](self, step_name: str, step: Callable[[], R]) -> R:
        """Run the step with retries and return its result, or raise the final attempt's error."""
        for attempt in range(self.retries):
            try:
                return step()
            except Exception:
                log.warning(
                    "%s failed; retry %d follows", step_name, attempt + 1, exc_info=True
                )
                time.sleep(self.pause_seconds * 2**attempt)
        return step()


DEFAULT_RETRY = RetryPolicy()
