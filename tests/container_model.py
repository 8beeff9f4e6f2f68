"""Sequential, recursive reference implementation for testing the distributed unpacker."""

import gzip
import hashlib
import io
import posixpath
import tarfile
import zipfile
import zlib
from dataclasses import dataclass, field

from questmill.functions.formats import SIGNATURES

BUILD_ROOT = "N:\\work\\root\\"


def normalize_path(path: str) -> str:
    path = path.replace("\\", "/")
    segments = [segment for segment in path.split("/") if segment not in ("", ".")]
    return ("/" * path.startswith("/") + "/".join(segments)).lower()


def detect_format_label(data: bytes) -> str | None:
    return next(
        (s.label for s in SIGNATURES if data[s.offset :].startswith(s.magic)), None
    )


def contents(data: bytes) -> list[tuple[str | None, bytes]] | None:
    """Return a container's (name, data) members, or None for a plain file. Raise if corrupt."""
    match detect_format_label(data):
        case "GZIP":
            return [(None, gzip.decompress(data))]
        case "ZLIB":
            return [(None, zlib.decompress(data))]
        case "ZIP":
            archive = zipfile.ZipFile(io.BytesIO(data))
            return [
                (i.filename, archive.read(i))
                for i in archive.infolist()
                if not i.is_dir()
            ]
        case "TAR":
            archive = tarfile.open(fileobj=io.BytesIO(data))
            members = [
                (i.name, archive.extractfile(i).read()) for i in archive if i.isfile()
            ]
            last_member = archive.getmembers()[-1]
            end_offset = last_member.offset_data + -(-last_member.size // 512) * 512
            if data[end_offset : end_offset + 512] != bytes(512):
                raise EOFError
            return members
    return None


def _hash_parts(*parts: str | None) -> str:
    joined = "::".join(part for part in parts if part is not None)
    return hashlib.sha256(joined.encode()).hexdigest()


@dataclass
class UnpackResult:
    edges: list[tuple] = field(default_factory=list)
    leaves: list[tuple[str, str, bytes]] = field(default_factory=list)
    damaged: list[tuple[str, bytes]] = field(default_factory=list)
    chains: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def visit(
        self,
        root_path: str,
        lineage: tuple[str, ...],
        parent_id: str | None,
        data: bytes,
    ) -> bool:
        """Recursively unpack a file and return whether it is a container."""
        try:
            members = contents(data)
        except (
            EOFError,
            gzip.BadGzipFile,
            zlib.error,
            zipfile.BadZipFile,
            tarfile.TarError,
        ):
            self.damaged.append((root_path, data))
            return True
        path = lineage[-1]
        node_id = _hash_parts(parent_id, lineage[-1])
        for name, member_data in members or []:
            if name is None and self.visit(root_path, lineage, parent_id, member_data):
                continue
            member_path = (
                posixpath.splitext(path)[0]
                if name is None
                else _resolve_member_path(name, path)
            )
            size = None if name is None else len(member_data)
            self.edges.append(
                (
                    parent_id,
                    path,
                    node_id,
                    member_path,
                    _hash_parts(node_id, member_path),
                    name,
                    size,
                    detect_format_label(data),
                    detect_format_label(member_data),
                )
            )
            self.chains[_hash_parts(node_id, member_path)] = (*lineage, member_path)
            if name is None or not self.visit(
                root_path, (*lineage, member_path), node_id, member_data
            ):
                self.leaves.append((member_path, root_path, member_data))
        return members is not None


def _resolve_member_path(name: str, container_path: str) -> str:
    if name.startswith(BUILD_ROOT):
        return normalize_path(name.removeprefix(BUILD_ROOT))
    parent_dir = container_path[: container_path.rfind("/") + 1]
    return normalize_path(
        parent_dir + (name.split("\\")[-1] if name.startswith("N:") else name)
    )


def unpack(files: dict[str, bytes]) -> UnpackResult:
    result = UnpackResult()
    for path in sorted(files):
        result.visit(path, (normalize_path(path),), None, files[path])
    return result
