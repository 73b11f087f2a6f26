"""Run parametrized test cases concurrently, since a single case on small tables leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_MAX_WORKERS = 6


def submit_for_selected_tests(
    request: pytest.FixtureRequest, run_case: Callable, *param_names: str
) -> Iterator[dict[tuple, Future]]:
    """Submit ``run_case`` with the named parameters of every selected test that uses the calling fixture.

    Yields a dict of futures keyed by parameter values. Use with ``yield from`` inside a fixture.
    """
    dependent_tests = [
        item
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    cases = dict.fromkeys(
        tuple(item.callspec.params[name] for name in param_names)
        for item in dependent_tests
    )
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        yield {case: pool.submit(run_case, *case) for case in cases}
        pool.shutdown(cancel_futures=True)
