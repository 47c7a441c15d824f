"""Test doubles for recording LiveModel request attempts across processes and simulating crashes."""

import json
import sys
from dataclasses import asdict
from pathlib import Path
from uuid import uuid4

from pyspark import cloudpickle

from pairsmith.inference import LiveModel
from pairsmith.inference.client import IMMEDIATE_RETRIES

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RequestRecorder:
    """Provide a `model` that logs each attempt to disk and replies with the texts from `respond(request)`."""

    def __init__(self, log_dir, respond, **options):
        self._folder = log_dir = Path(log_dir) / f"attempts-{uuid4().hex}"
        log_dir.mkdir()

        def client(request):
            (log_dir / uuid4().hex).write_text(json.dumps(asdict(request)))
            content = [{"text": text} for text in respond(request)]
            return json.dumps(
                {
                    "output": [
                        {"type": "message", "role": "assistant", "content": content}
                    ]
                }
            )

        self.model = LiveModel(
            lambda: client, IMMEDIATE_RETRIES, **{"partitions": 2, **options}
        )

    def attempts(self, task=None):
        recorded = [json.loads(path.read_text()) for path in self._folder.iterdir()]
        return [attempt for attempt in recorded if task in (None, attempt["task"])]

    def sent(self, task=None):
        """Return a sorted list containing one list of German texts per attempt."""
        return sorted(
            [row["mt_de"] for row in attempt["rows"]] for attempt in self.attempts(task)
        )


class SimulatedCrash(Exception):
    pass


class CrashingModel:
    """Delegate to `model`, but raise `SimulatedCrash` on the `at`-th call to `answer`."""

    def __init__(self, model, at):
        self._model, self._left = model, at
        self.needs_journal = model.needs_journal
        self.requests_per_commit = model.requests_per_commit
        self.identity = model.identity

    def lanes(self, spark):
        return [self]

    def answer(self, requests, task):
        self._left -= 1
        if not self._left:
            raise SimulatedCrash
        return self._model.answer(requests, task)
