"""Request batching that lets concurrent model fits share Spark jobs."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import AbstractContextManager, contextmanager
from threading import Condition, get_ident
from typing import Generic, TypeVar

Request = TypeVar("Request")
Answer = TypeVar("Answer")


class RequestBatcher(Generic[Request, Answer]):
    """Batches requests from concurrent threads into a single call to ``batch_handler``."""

    def __init__(
        self, batch_handler: Callable[[Sequence[Request]], Sequence[Answer]]
    ) -> None:
        self._serve = batch_handler
        self._changed = Condition()
        self._awaited: set[int] = set()
        self._waiting: dict[Future, Request] = {}

    def member(self) -> AbstractContextManager[None]:
        """Return a context in which other threads wait for each of this thread's requests, keeping them in sync."""
        return self._being_awaited(True)

    def apart(self) -> AbstractContextManager[None]:
        """Return a context in which this thread opts out of batching and does not block other threads."""
        return self._being_awaited(False)

    def answer(self, prepare_request: Callable[[], Request]) -> Answer:
        """Submit a request and return its result. Waits for threads still preparing, but not for in-flight batches."""
        future, batch = Future(), {}
        with self.member():
            request = prepare_request()
            with self._changed:
                self._waiting[future] = request
        with self.apart():
            with self._changed:
                self._changed.wait_for(
                    lambda: not self._awaited or future not in self._waiting
                )
                if future in self._waiting:
                    batch, self._waiting = self._waiting, {}
            if batch:
                self._serve_all(batch)
            return future.result()

    @contextmanager
    def _being_awaited(self, is_awaited: bool) -> Iterator[None]:
        def set_awaited(state: bool) -> None:
            with self._changed:
                (self._awaited.add if state else self._awaited.discard)(get_ident())
                self._changed.notify_all()

        was_awaited = get_ident() in self._awaited
        set_awaited(is_awaited)
        try:
            yield
        finally:
            set_awaited(was_awaited)

    def _serve_all(self, requests: dict[Future, Request]) -> None:
        try:
            results = self._serve(list(requests.values()))
        except BaseException as error:
            for future in requests:
                future.set_exception(error)
            raise
        for future, result in zip(requests, results):
            future.set_result(result)
