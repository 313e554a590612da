"""A byte-pair tokenizer compiled, state by state, into a token-counting transducer.

A byte-pair tokenizer joins adjacent symbols in order of priority, so a text's
token count seems to need the whole text. It does not: the last token of every
prefix follows from the last tokens of a few shorter prefixes, those at which a
vocabulary piece may still be under way. That bounded memory is the state of a
deterministic machine. Reading a character moves to the next state and emits
the change in the number of tokens; the sum of what is emitted is the count.

States and transitions are made when a text first needs them and are kept in a
table that numpy walks for many chunks of text at once. A *reset* is a position
that no vocabulary piece can span, such as the start of a word: what was read
before it no longer matters. Every chunk begins at a reset and ends where the
next begins, so its first state is known, chunks are walked in parallel, and
their counts add up. A long run without a reset is one chunk.
"""

from __future__ import annotations

import numpy as np

START = 0
SPACE = "▁"
# Rows and columns with which the table starts; both double when they run out.
FIRST_STATES, FIRST_SYMBOLS = 1 << 12, 64
# Table entries (4 bytes each) after which it starts afresh, so memory stays bounded.
MAX_ENTRIES = 1 << 26
# A table entry holds the next state and the emitted count plus this offset.
SHIFT, OFFSET = 6, 32
NEVER = float("inf")
# Characters that one lane reads, and that are held at once.
LANE, HELD = 256, 1 << 22
# With fewer lanes than this, numpy's cost for each call outweighs its speed.
FEW = 12


class TokenCounter:
    """Counts the tokens that a byte-pair vocabulary with byte fallback gives.

    ``ranks`` maps each piece to its priority (smaller joins first). A
    character that is no piece counts one token for each of its UTF-8 bytes.
    """

    def __init__(self, ranks: dict[str, int], max_entries: int = MAX_ENTRIES):
        self.ranks = ranks
        self.max_entries = max_entries
        self.prefixes = {p[:i] for p in ranks for i in range(1, len(p))}
        joined = {p[i : i + 2] for p in ranks for i in range(len(p) - 1)}
        letters = sorted({c for pair in joined for c in pair})
        # Characters in no longer piece behave alike but for their own count.
        self.letter = np.zeros(0x110000, np.uint16)
        self.letter[0x80:0x800], self.letter[0x800:0x10000], self.letter[0x10000:] = 1, 2, 3
        self.alone = 4
        for p in ranks:
            if len(p) == 1:
                self.letter[ord(p)] = 0
        for i, c in enumerate(letters):
            self.letter[ord(c)] = self.alone + i
        self.letters = ["\0"] * self.alone + letters
        n = len(self.letters)
        self.linked = np.zeros((n, n), bool)
        at = {c: i for i, c in enumerate(self.letters)}
        for a, b in joined:
            self.linked[at[a], at[b]] = True
        self.splits: dict[str, tuple[str, str] | None] = {}
        self._clear()

    def _clear(self) -> None:
        self.states: dict[tuple, int] = {(("", "", 0),): START}
        self.memory = [(("", "", 0),)]
        self.columns = np.full(len(self.letters), -1, np.int32)
        self.in_column: list[int] = []
        self.table = np.full((FIRST_STATES, FIRST_SYMBOLS), -1, np.int32)

    def _split(self, piece: str) -> tuple[str, str] | None:
        """The two symbols whose joining completes ``piece``; None if it is never made or a single one."""
        if piece not in self.splits:
            parts, last = list(piece), None
            while len(parts) > 1:
                best = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], NEVER))
                last = (parts[best], parts[best + 1])
                if last[0] + last[1] not in self.ranks:
                    break
                parts[best : best + 2] = [last[0] + last[1]]
            self.splits[piece] = last if len(parts) == 1 else None
        return self.splits[piece]

    def _follows(self, left: str, token: str) -> bool:
        """Whether ``token`` can come right after ``left``.

        Both are taken apart in the reverse of the order in which they were
        joined. If the symbols then next to each other could have been joined
        earlier than the ones just taken apart, the tokenizer did so.
        """
        if len(token) > 1 and self._split(token) is None:
            return False
        if not left:
            return True
        ranks, limit = self.ranks, NEVER
        while True:
            if ranks.get(left + token, NEVER) < limit:
                return False
            first = ranks[left] if len(left) > 1 else -1
            second = ranks[token] if len(token) > 1 else -1
            if first < 0 and second < 0:
                return True
            if first > second:
                left, limit = self._split(left)[1], first
            else:  # of equals the left one is joined first
                token, limit = self._split(token)[0], second + 0.5

    def _step(self, state: int, letter: int) -> int:
        """The table entry for reading ``letter`` in ``state``; makes the state it leads to."""
        if letter < self.alone:
            return (START << SHIFT) + OFFSET + letter + 1
        c, memory = self.letters[letter], self.memory[state]
        for before, last, count in memory:
            token = before + c
            if (token in self.ranks or not before) and self._follows(last, token):
                break
        emitted = count + (1 if token in self.ranks else len(c.encode()))
        reached = (*((b + c, t, n - emitted) for b, t, n in memory if b + c in self.prefixes), ("", token, 0))
        if reached not in self.states:
            self.states[reached] = len(self.memory)
            self.memory.append(reached)
        return (self.states[reached] << SHIFT) + OFFSET + emitted

    def _fill(self, states: np.ndarray, columns: np.ndarray) -> None:
        """Make the missing transitions for these pairs of state and table column."""
        pairs = np.unique(states.astype(np.int64) << 16 | columns)
        for state, column in zip((pairs >> 16).tolist(), (pairs & 0xFFFF).tolist(), strict=True):
            entry = self._step(state, self.in_column[column])
            if len(self.memory) > len(self.table):
                self.table = np.vstack([self.table, np.full_like(self.table, -1)])
            self.table[state, column] = entry

    def _columns_of(self, letters: np.ndarray) -> np.ndarray:
        """The table columns of ``letters``; gives each new letter one."""
        for letter in np.flatnonzero(np.bincount(letters, minlength=len(self.letters))).tolist():
            if self.columns[letter] < 0:
                if len(self.in_column) == self.table.shape[1]:
                    self.table = np.hstack([self.table, np.full_like(self.table, -1)])
                self.columns[letter] = len(self.in_column)
                self.in_column.append(letter)
        return self.columns[letters]

    def _walk(self, text: str, begins: np.ndarray) -> np.ndarray:
        """Token counts of the parts of ``text`` that begin at ``begins``."""
        if self.table.size > self.max_entries:
            self._clear()
        letters = self.letter[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        keep = np.empty(len(letters), np.int32)  # 0 at a reset
        keep[0], keep[1:] = 0, self.linked[letters[:-1], letters[1:]]
        keep[begins] = 0
        columns = self._columns_of(letters)
        resets = np.flatnonzero(keep == 0)
        starts = resets[np.searchsorted(resets, np.arange(0, resets[-1] + 1, LANE))]
        starts = np.union1d(starts, begins)
        lengths = np.diff(starts, append=len(letters))
        order = np.argsort(-lengths, kind="stable")
        at, lengths = starts[order], lengths[order]
        state, tokens = np.zeros(len(at), np.int32), np.zeros(len(at), np.int64)
        lanes, step = len(at), 0
        flat, width = self.table.reshape(-1), self.table.shape[1]
        while lanes > FEW:
            now = at[:lanes] + step
            before, column = state[:lanes] * keep.take(now), columns.take(now)
            entry = flat.take(before * width + column)
            if entry.min() < 0:
                missing = entry < 0
                self._fill(before[missing], column[missing])
                flat = self.table.reshape(-1)
                entry = flat.take(before * width + column)
            state[:lanes] = entry >> SHIFT
            tokens[:lanes] += (entry & (1 << SHIFT) - 1) - OFFSET
            step += 1
            lanes = int(np.searchsorted(-lengths, -step, side="left"))
        for lane in range(lanes):
            here, stop, now = int(at[lane]) + step, int(at[lane] + lengths[lane]), int(state[lane])
            for column, kept in zip(columns[here:stop].tolist(), keep[here:stop].tolist(), strict=True):
                now *= kept
                entry = int(self.table[now, column])
                if entry < 0:
                    self._fill(np.array([now]), np.array([column]))
                    entry = int(self.table[now, column])
                now = entry >> SHIFT
                tokens[lane] += (entry & (1 << SHIFT) - 1) - OFFSET
        part = np.searchsorted(begins, at, side="right") - 1
        return np.bincount(part, tokens, len(begins)).astype(np.int64)

    def _parts(self, text: str):
        """``text`` in parts of bounded length, each beginning at a reset."""
        begin = 0
        while len(text) - begin > HELD:
            cut = begin + HELD
            while cut < len(text) and self.linked[self.letter[ord(text[cut - 1])], self.letter[ord(text[cut])]]:
                cut += 1
            yield text[begin:cut]
            begin = cut
        if begin < len(text):
            yield text[begin:]

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        counts, held, owners, size = np.zeros(len(texts), np.int64), [], [], 0
        for i, text in enumerate(texts):
            for part in self._parts(text):
                held.append(part)
                owners.append(i)
                size += len(part)
                if size >= HELD:
                    self._add(counts, held, owners)
                    held, owners, size = [], [], 0
        if held:
            self._add(counts, held, owners)
        return counts

    def _add(self, counts: np.ndarray, held: list[str], owners: list[int]) -> None:
        begins = np.cumsum([0, *map(len, held[:-1])])
        np.add.at(counts, owners, self._walk("".join(held), begins))


class PieceTokenCounter(TokenCounter):
    """Token counts of a SentencePiece byte-pair model that leaves characters as they are.

    Equals the length of the library's own encoding, without begin or end
    tokens. Models that also normalise the text are refused.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize("  ﬁ  b ") != SPACE * 3 + "ﬁ" + SPACE * 2 + "b" + SPACE:
            raise ValueError(f"{path} normalises text; only models that keep every character can be compiled")
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        pieces = [i for i in range(model.get_piece_size()) if not any(f(i) for f in special)]
        super().__init__({model.id_to_piece(i): -model.get_score(i) for i in pieces})

    def count(self, texts: list[str]) -> np.ndarray:
        return super().count([SPACE + x.replace(" ", SPACE) if x else "" for x in texts])
