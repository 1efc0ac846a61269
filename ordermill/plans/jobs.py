"""What every warehouse job shares: a log line on success and its own name on failure."""

import logging
from collections.abc import Callable
from functools import wraps
from typing import ParamSpec, TypeVar

logger = logging.getLogger(__name__)

Arguments = ParamSpec("Arguments")
Report = TypeVar("Report")


class JobFailed(RuntimeError):
    """A job stopped on an error. No table holds any part of a write that it hadn't finished."""


def job(run: Callable[Arguments, Report]) -> Callable[Arguments, Report]:
    """Log the job's report, and raise its errors as :class:`JobFailed` under the innermost job's name."""

    @wraps(run)
    def named_job(*arguments: Arguments.args, **options: Arguments.kwargs) -> Report:
        try:
            report = run(*arguments, **options)
        except JobFailed:
            raise
        except Exception as error:
            raise JobFailed(f"{run.__name__} failed: {error}") from error
        logger.info("%s finished: %s", run.__name__, report)
        return report

    return named_job
