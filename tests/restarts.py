"""Helpers for simulating a crash by modifying the checkpoints in a job's work directory."""

from pathlib import Path


def delete_last_commit(work_dir: str) -> None:
    """Delete each stream's latest commit to simulate a crash between writing and committing."""
    commit_dirs = list(Path(work_dir).rglob("checkpoint/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(get_committed_batch_ids(commit_dir.parent.parent))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            Path(commit_dir, name).unlink(missing_ok=True)


def get_committed_batch_ids(stream_dir: str | Path) -> list[int]:
    """Return the sorted IDs of a stream's committed micro-batches."""
    commits = Path(stream_dir, "checkpoint", "commits").iterdir()
    return sorted(int(entry.name) for entry in commits if entry.name.isdigit())
