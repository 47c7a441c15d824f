"""HTTP client for hosted chat models that accept a list of messages as `input` and return `output` items."""

import json
import os
import sys
import urllib.error
import urllib.request
from http import HTTPStatus

from pyspark import cloudpickle

from pairsmith.inference.client import BadRequest, Request, ServiceError

cloudpickle.register_pickle_by_value(sys.modules[__name__])

API_KEY_ENV_VAR = "PAIRSMITH_API_KEY"


class HostedClient:
    """Sends one POST request to `endpoint` per attempt. Usage: `LiveModel(partial(HostedClient, endpoint, name))`.

    The API key is read from the executor's environment, so it never appears in a query plan or an event log.
    """

    def __init__(
        self,
        endpoint: str,
        model_name: str,
        key_variable: str = API_KEY_ENV_VAR,
        timeout: float = 60.0,
    ):
        if key_variable not in os.environ:
            raise RuntimeError(
                f"The executors' environment has no {key_variable} to give the API key"
            )
        self._endpoint = endpoint
        self._model_name = model_name
        self._api_key = os.environ[key_variable]
        self._timeout = timeout

    def __call__(self, request: Request) -> str:
        body = {
            "model": self._model_name,
            "input": request.messages,
            "temperature": request.temperature,
            "max_output_tokens": request.max_output_tokens,
        }
        headers = {"Content-Type": "application/json", "Idempotency-Key": request.key}
        http_request = urllib.request.Request(
            self._endpoint, json.dumps(body).encode(), headers
        )
        http_request.add_unredirected_header("Authorization", f"Bearer {self._api_key}")
        try:
            with urllib.request.urlopen(
                http_request, timeout=self._timeout
            ) as response:
                return response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            if error.code == HTTPStatus.BAD_REQUEST:
                raise BadRequest(error.reason) from error
            raise ServiceError(f"{error.code} {error.reason}", error.code) from error
