"""Prefetch query results concurrently for the tests, since scheduler overhead dominates on small tables."""

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from feedloom.queries.directory import get_all_queries


@contextmanager
def running(
    spark, names: Iterable[str], tables_dir: str
) -> Iterator[dict[str, Future]]:
    """Submit the queries to a thread pool and yield a dict that maps each name to a future of its Arrow table."""
    queries = get_all_queries()

    def run_query(name: str):
        return queries[name](spark, tables_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(run_query, name) for name in dict.fromkeys(names)}
    finally:
        pool.shutdown(cancel_futures=True)
