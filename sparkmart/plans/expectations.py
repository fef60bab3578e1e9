"""Runtime assertions that jobs use to verify their safeguards work on the current cluster."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from sparkmart.errors import VerificationError

log = logging.getLogger(__name__)


@contextmanager
def expect_failure(attempt: str, *errors: type[Exception]) -> Iterator[None]:
    """Assert that the block raises one of `errors`."""
    try:
        yield
    except errors as error:
        log.info("%s failed as it should, with %s", attempt, type(error).__name__)
    else:
        raise VerificationError(f"{attempt} should have failed")
