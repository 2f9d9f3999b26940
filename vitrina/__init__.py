"""vitrina: book-catalogue scraping analytics as Spark DataFrame jobs.

The library turns a fetch log of catalogue pages into product records and
price reports.  Every step is a plain function over DataFrames or Columns:

* ``vitrina.functions`` - column expressions: price cleaning, digits, capture
  times, URL hosts, and the Arrow-batched HTML page parser.
* ``vitrina.sources`` - table readers, document-collection read/append,
  CSV export and HTTP fetching.
* ``vitrina.operators`` - DataFrame -> DataFrame building blocks: current
  page versions, card extraction, crawls over next links, cleaning,
  reports, sketches and models.
* ``vitrina.plans`` - end-to-end jobs that take ``(spark, data_dir)`` and
  return the result DataFrame.
* ``vitrina.streaming`` - Structured Streaming versions of the loads and
  reports.
"""

__version__ = "0.1.0"


def ship_with_udfs() -> None:
    """Pickle this package's functions by value inside Python UDFs.

    Executors then run the page parser and other per-row helpers without the
    package being installed on them.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _WorkerCache:
    def __init__(self, size: int, function):
        from functools import lru_cache

        self.size, self.function, self.cached = size, function, lru_cache(size)(function)

    def __call__(self, *args):
        return self.cached(*args)

    def __reduce__(self):
        return _WorkerCache, (self.size, self.function)


def worker_cache(size: int):
    """``functools.lru_cache`` for functions that Python UDFs call.

    Unlike a plain one it is pickled by value with its function, so executors
    need no installed package; each starts with nothing cached.
    """
    return lambda function: _WorkerCache(size, function)
