"""A lease-based lock that allows only one process at a time to write to a directory."""

from __future__ import annotations

import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from tillwatch.errors import ConflictError
from tillwatch.sources.files import Folder

LEASES_DIR = "_writers"

# A lease that is not renewed within this time expires, and its holder is presumed dead.
LEASE_SECONDS = 60


@contextmanager
def sole_writer(folder: Folder, patience: timedelta) -> Iterator[None]:
    """Hold the write lock, or raise ``ConflictError`` if it is not acquired within ``patience``.

    Each process writes its own lease file before checking for others. If two processes race, at
    least one sees the other, so the lock needs no atomic operation and works on object stores.
    """
    deadline = time.monotonic() + patience.total_seconds()
    while not (lease_path := _try_acquire_lease(folder)):
        if time.monotonic() >= deadline:
            raise ConflictError(f"another job is writing to {folder.path}")
        time.sleep(random.uniform(0.05, 0.5))

    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(LEASE_SECONDS / 4):
            folder.write_bytes(lease_path, b"", overwrite=True)

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        folder.remove_own(lease_path)


def _try_acquire_lease(folder: Folder) -> str | None:
    lease_path = folder.fresh_name(f"{LEASES_DIR}/")
    folder.write_bytes(lease_path, b"")
    renewal_times = folder.change_times(LEASES_DIR)
    now = renewal_times.pop(lease_path.removeprefix(f"{LEASES_DIR}/"))
    if all(now - renewed_at > LEASE_SECONDS for renewed_at in renewal_times.values()):
        return lease_path
    folder.remove_own(lease_path)
    return None
