"""A trie in two arrays: the child of node ``s`` by symbol ``c`` lies at ``base[s] + c``, where ``check`` holds ``s``."""

from __future__ import annotations

from collections.abc import Hashable, Iterator

FREE = -1
TRIES = 64  # free places tried for a node's children before they go to the end of the arrays


class DoubleArray:
    """Built once from distinct sequences; node 0 is the root, and ``nodes`` lists parents before children."""

    def __init__(self, paths: list[list[Hashable]]):
        paths = sorted(paths)
        self.symbols = self._dense(paths)
        coded = [[self.symbols[symbol] for symbol in path] for path in paths]
        self.base, self.check, self.nodes = [0], [0], [0]
        self._free = 1
        waiting = [(0, 0, len(coded), 0)]
        for node, first, last, depth in waiting:  # grows while it is read
            if first < last and len(coded[first]) == depth:  # the one path that ends here
                first += 1
            children = []
            while first < last:
                symbol, start = coded[first][depth], first
                while first < last and coded[first][depth] == symbol:
                    first += 1
                children.append((symbol, start, first))
            if not children:
                continue
            self._place(node, [symbol for symbol, _, _ in children])
            for symbol, start, end in children:
                child = self.base[node] + symbol
                self.nodes.append(child)
                waiting.append((child, start, end, depth + 1))

    @staticmethod
    def _dense(paths: list[list[Hashable]]) -> dict[Hashable, int]:
        """Numbers for the symbols, level by level, so that siblings mostly have neighbouring ones."""
        numbers: dict[Hashable, int] = {}
        depth = 0
        while paths := [path for path in paths if len(path) > depth]:
            for path in paths:
                numbers.setdefault(path[depth], len(numbers))
            depth += 1
        return numbers

    def _place(self, node: int, symbols: list[int]) -> None:
        check = self.check
        while self._free < len(check) and check[self._free] != FREE:
            self._free += 1
        lowest, at, tries = min(symbols), self._free, 0
        while at < len(check):
            if check[at] == FREE:
                shift = at - lowest
                if all(shift + s >= len(check) or check[shift + s] == FREE for s in symbols):
                    break
                tries += 1
            at = at + 1 if tries < TRIES else len(check)
        self.base[node] = at - lowest
        missing = at - lowest + max(symbols) + 1 - len(check)
        if missing > 0:
            self.base += [0] * missing
            check += [FREE] * missing
        for symbol in symbols:
            check[at - lowest + symbol] = node

    def walk(self, path: list[Hashable]) -> Iterator[int]:
        """The nodes that a sequence passes below the root, as far as the trie holds it."""
        node = 0
        for symbol in path:
            child = self.base[node] + self.symbols.get(symbol, len(self.check))
            if not 0 < child < len(self.check) or self.check[child] != node:
                return
            yield child
            node = child
