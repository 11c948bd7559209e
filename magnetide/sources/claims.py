"""Lease-based locking that limits a folder of tables to a single writer process.

A process writes its own lease file, then checks for other active leases. Two processes that start
concurrently may both be rejected, but can never both acquire the lock. The lease is renewed while
held, so it expires automatically if its host fails.
"""

from __future__ import annotations

import json
import os
import socket
import time
import uuid
from contextlib import suppress
from threading import Event, Lock, Thread

from pyspark.sql import SparkSession

from magnetide.storage import Folder, resolve_folder

LEASE_RENEWAL_SECONDS = 15
LEASE_EXPIRY_SECONDS = 120


class FolderLockedError(RuntimeError):
    """Another process is writing to the folder."""


def _is_lease_active(lease: dict) -> bool:
    if lease["host"] == socket.gethostname() and os.name == "posix":
        try:
            with suppress(PermissionError):
                os.kill(lease["pid"], 0)
        except ProcessLookupError:
            return False
    return time.time() - lease["renewed"] < LEASE_EXPIRY_SECONDS


class FolderLease:
    """Context manager for a lease that is exclusive to one process and shared by its threads."""

    def __init__(self, lease_folder: Folder) -> None:
        self._writers = lease_folder
        self._name = uuid.uuid4().hex
        self._mutex = Lock()
        self._holders = 0
        self._released = Event()

    def __enter__(self) -> None:
        with self._mutex:
            if not self._holders:
                self._take()
            self._holders += 1

    def __exit__(self, *_: object) -> None:
        with self._mutex:
            self._holders -= 1
            if not self._holders:
                self._released.set()
                self._renewal.join()
                self._withdraw()

    def _take(self) -> None:
        self._announce()
        other_lease_files = (
            name
            for name in self._writers.names()
            if name.isalnum() and name != self._name
        )
        for lease in map(
            json.loads, filter(None, map(self._writers.read_text, other_lease_files))
        ):
            if _is_lease_active(lease):
                self._withdraw()
                folder = os.path.dirname(self._writers.root)
                raise FolderLockedError(
                    f"process {lease['pid']} on {lease['host']} writes to {folder}"
                )
        self._released.clear()
        self._renewal = Thread(target=self._renew, daemon=True)
        self._renewal.start()

    def _announce(self) -> None:
        lease = {
            "host": socket.gethostname(),
            "pid": os.getpid(),
            "renewed": time.time(),
        }
        self._writers.write_text(self._name, json.dumps(lease))

    def _renew(self) -> None:
        while not self._released.wait(LEASE_RENEWAL_SECONDS):
            with suppress(OSError):
                self._announce()

    def _withdraw(self) -> None:
        self._writers.filesystem.delete_file(f"{self._writers.root}/{self._name}")


_leases: dict[str, FolderLease] = {}


def claim_on(spark: SparkSession, folder: str) -> FolderLease:
    """Return this process's lease for `folder`.

    Entering it raises `FolderLockedError` if another process holds an active lease.
    """
    lease_folder = resolve_folder(spark, f"{folder}/_writers")
    return _leases.setdefault(lease_folder.root, FolderLease(lease_folder))
