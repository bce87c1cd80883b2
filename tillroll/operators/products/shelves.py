"""Hash-partition products so matrix operations need only one bucket in memory at a time."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import pmod, xxhash64


@dataclass(frozen=True)
class ProductBuckets:
    """A hash partitioning of products by name into ``count`` buckets of roughly equal size."""

    count: int

    @classmethod
    def holding(cls, num_products: int, bucket_size: int) -> Self:
        """Create enough buckets of about ``bucket_size`` to hold ``num_products`` products."""
        return cls(num_products // bucket_size + 1)

    def of(self, name_col: str) -> Column:
        """Return the bucket id for the product name in ``name_col``."""
        return pmod(xxhash64(name_col), self.count)

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.count))
