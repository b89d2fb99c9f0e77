"""A persistent journal of build runs, used to resume interrupted builds."""

from dataclasses import asdict, dataclass, field

from stayframe.sources.files import Folder


@dataclass(frozen=True)
class BuildOutcome:
    """The build result for a source or relation: ``passed``, ``failed`` or ``skipped``.

    ``withheld`` lists the folders of a table that failed its quality gate and was not published.
    """

    relation: str
    run: int
    status: str
    row_count: int | None = None
    failed_checks: int | None = None
    checks: list[dict] = field(default_factory=list)
    withheld: list[str] = field(default_factory=list)


class RunJournal:
    """Starts the next numbered run under ``runs/`` and writes one file per completed relation."""

    def __init__(self, folder: Folder, inputs: dict):
        self._folder = folder
        self._inputs = inputs
        self.run = max(map(int, folder.children("runs")), default=0) + 1
        folder.create_json(f"{_run_folder(self.run)}/inputs.json", inputs)

    def record(self, outcome: BuildOutcome) -> None:
        """Record the outcome of publishing and checking a relation."""
        name = f"{_run_folder(self.run)}/relations/{outcome.relation}.json"
        self._folder.create_json(name, asdict(outcome))

    def finish(self) -> None:
        """Mark the run as complete so that it is not resumed."""
        self._folder.create_json(f"{_run_folder(self.run)}/finished.json", {})

    def reusable(self) -> dict[str, BuildOutcome]:
        """Return outcomes from the immediately preceding interrupted runs with the same inputs."""
        outcomes = {}
        for run in range(self.run - 1, 0, -1):
            folder = _run_folder(run)
            files = self._folder.children(folder)
            if "finished.json" in files or "inputs.json" not in files:
                break
            if read_run_inputs(self._folder, run) != self._inputs:
                break
            for name in self._folder.children(f"{folder}/relations"):
                outcome = BuildOutcome(
                    **self._folder.read_json(f"{folder}/relations/{name}")
                )
                outcomes[outcome.relation] = outcome
        return outcomes


def get_last_published_run(folder: Folder, relation: str) -> int:
    """Return the number of the latest run that built and published a relation, or 0 if none."""
    for run in map(int, reversed(folder.children("runs"))):
        name = f"{_run_folder(run)}/relations/{relation}.json"
        if folder.exists(name) and not BuildOutcome(**folder.read_json(name)).withheld:
            return run
    return 0


def read_run_inputs(folder: Folder, run: int) -> dict:
    """Read the inputs recorded at the start of a run."""
    return folder.read_json(f"{_run_folder(run)}/inputs.json")


def _run_folder(run: int) -> str:
    return f"runs/{run:06d}"
