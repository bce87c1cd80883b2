"""A lease-based lock that prevents concurrent writes to the same table."""

import logging
import random
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Event, Thread

from pyspark.sql import SparkSession

from tillroll.storage import TempPath, Storage

log = logging.getLogger(__name__)

LEASE_SECONDS = 300.0


class AlreadyRunningError(RuntimeError):
    """Another run holds the lock."""


class LostLockError(AlreadyRunningError):
    """The lease expired before it was renewed, so another run may have acquired the lock."""


@contextmanager
def exclusive_run(
    spark: SparkSession,
    lock_dir: str,
    lease_seconds: float = LEASE_SECONDS,
    *,
    wait: bool = False,
) -> Iterator[Callable[[], None]]:
    """Acquire the lock in ``lock_dir``. If it is held, block when ``wait`` is set, or else raise.

    Each run writes its own lease file before checking for others, so at least one of two racing
    runs detects the conflict, even on stores without atomic create. A heartbeat thread renews the
    lease; a killed run's lease expires after ``lease_seconds``.

    Yields a callable that raises if this run's lease has ever expired. Call it before each write.
    """
    storage = Storage(spark)
    lease_file = TempPath(storage, lock_dir, "claim")
    app_id = spark.sparkContext.applicationId
    stop_event = Event()

    def try_acquire() -> bool:
        storage.write_text(lease_file.path, app_id)
        lease_mtimes = {
            entry.name: entry.modified for entry in storage.children(lock_dir)
        }
        expiry_cutoff = lease_mtimes.pop(lease_file.name) - lease_seconds * 1000
        return all(mtime <= expiry_cutoff for mtime in lease_mtimes.values())

    def validate_lease() -> None:
        if time.time() - renewed_at > lease_seconds:
            raise LostLockError(f"the lock in {lock_dir} has lapsed; run the job again")

    def renew_lease() -> None:
        nonlocal renewed_at
        while not stop_event.wait(lease_seconds / 5):
            try:
                validate_lease()
                attempted_at = time.time()
                storage.write_text(lease_file.path, app_id)
                validate_lease()
                renewed_at = attempted_at
            except LostLockError:
                return
            except Exception:
                log.exception("could not renew the claim %s", lease_file.path)

    heartbeat_thread = Thread(target=renew_lease, daemon=True)
    try:
        while not try_acquire():
            lease_file.remove()
            if not wait:
                raise AlreadyRunningError(
                    f"another run holds the lock in {lock_dir}; "
                    f"if it was killed, the lock frees itself within {lease_seconds:.0f} seconds"
                )
            log.warning("waiting for the lock in %s", lock_dir)
            time.sleep(random.uniform(0, lease_seconds / 10))
        renewed_at = time.time()
        heartbeat_thread.start()
        yield validate_lease
    finally:
        stop_event.set()
        if heartbeat_thread.is_alive():
            heartbeat_thread.join()
        lease_file.remove()
