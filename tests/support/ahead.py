"""Run the cases of a slow parametrized test concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_CONCURRENT_CASES = 4


def submit_checks(
    request: pytest.FixtureRequest, check: Callable[[str, str], None]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit `check` to a thread pool for each selected test that uses the calling fixture.

    Yields futures keyed by each test's `name` and `data` parameters. `data` names a fixture
    that provides a directory of raw tables; `check` receives `name` and that directory.
    """
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_CASES)
    yield {
        (name, data_fixture): pool.submit(
            check, name, request.getfixturevalue(data_fixture)
        )
        for name, data_fixture in cases
    }
    pool.shutdown(cancel_futures=True)
