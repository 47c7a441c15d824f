"""Inference backends for jobs: a live client or a replayed call log, each with optional journaling."""

from pairsmith.inference.attempt_log import AttemptLog
from pairsmith.inference.client import BadRequest, Request, RetryPolicy, ServiceError
from pairsmith.inference.hosted import HostedClient
from pairsmith.inference.journal import JournaledModel
from pairsmith.inference.live import LiveModel
from pairsmith.inference.model import Model
from pairsmith.inference.replay import ReplayModel

__all__ = [
    "AttemptLog",
    "BadRequest",
    "HostedClient",
    "JournaledModel",
    "LiveModel",
    "Model",
    "ReplayModel",
    "Request",
    "RetryPolicy",
    "ServiceError",
]
