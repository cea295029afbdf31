"""Starting the jobs of a module's tests together, since a small job leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager


def selected(request, *parameters: str) -> list[tuple]:
    """The values of ``parameters`` in each selected test of the requesting module that has them."""
    given = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    return [
        tuple(map(case.get, parameters))
        for case in given
        if case.keys() >= {*parameters}
    ]


@contextmanager
def started(run: Callable, cases: list[tuple]) -> Iterator[dict[tuple, Future]]:
    """The future result of ``run`` for each of the ``cases`` of arguments."""
    pool = ThreadPoolExecutor(6)
    try:
        yield {case: pool.submit(run, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
