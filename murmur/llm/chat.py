"""Chat formatting with compiled templates.

A template is text with `{{ value }}`, `{% for x in xs %}`, `{% if a == b %}`, `{% elif %}`,
`{% else %}` and `{% generation %}`, each block closed by its `end...` tag. Values are string
literals, variables, their fields (`turn.text`) and joins with `~`; `| escape` is the only filter.
Nothing else can be named, so a template can read the conversation and do no more. It is parsed
into a tree, constant parts are folded, and each node becomes a Python closure. What stands in a
generation block is marked: the result holds the text and the marked ranges, in code points.

`escape` puts a backslash into every control string of a text (after its first character, before
any backslashes that are there already), so texts cannot pass for markers, and `unescape` takes it
out again. Null roles, texts and fields count as empty. Turns stand by number, null first, then by
role and text. Rows without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
CONTROLS = (START, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = (
    "{% for turn in turns %}" + START + "{{ turn.role | escape }}" + TEXT
    + "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    + "{% else %}{{ turn.text | escape }}{% endif %}" + END + "{% endfor %}"
)
FORMATTED = "struct<text: string, marked: array<struct<start: int, end: int>>>"

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"\s*('[^']*'|[A-Za-z_]\w*(?:\.\w+)?|==|!=|~|\|)")
_ESCAPED = re.compile("|".join(f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS))


def escape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(f"({_ESCAPED.pattern})\\\\", r"\1", text)


class Output:
    """Text written so far and its marked ranges."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.marked: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


class Value(NamedTuple):
    """An expression: a constant, or a function of the variables."""

    constant: Any = None
    of: Callable[[dict], Any] | None = None

    def get(self, names: dict) -> Any:
        return self.constant if self.of is None else self.of(names)


def _combined(function: Callable, *values: Value) -> Value:
    if all(v.of is None for v in values):
        return Value(function(*(v.constant for v in values)))
    return Value(of=lambda names: function(*(v.get(names) for v in values)))


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _term(token: str) -> Value:
    if token[0] == "'":
        return Value(token[1:-1])
    name, _, field = token.partition(".")
    if field:
        return Value(of=lambda names: names[name].get(field) if isinstance(names[name], dict) else None)
    return Value(of=lambda names: names[name])


def _expression(source: str) -> Value:
    tokens, at = [], 0
    while at < len(source.rstrip()):
        match = _TOKEN.match(source, at)
        if not match:
            raise ValueError(f"not understood: {source[at:]!r}")
        tokens.append(match[1])
        at = match.end()
    if len(tokens) % 2 == 0:
        raise ValueError(f"incomplete expression: {source!r}")
    value = _term(tokens[0])
    for operator, token in zip(tokens[1::2], tokens[2::2]):
        if operator == "|":
            if token != "escape":
                raise ValueError(f"no such filter: {token}")
            value = _combined(lambda x: escape(_text(x)), value)
        elif operator == "~":
            value = _combined(lambda x, y: _text(x) + _text(y), value, _term(token))
        else:
            same = operator == "=="
            value = _combined(lambda x, y, same=same: (_text(x) == _text(y)) == same, value, _term(token))
    return value


Node = tuple  # ("text", Value), ("if", [(Value, nodes)]), ("for", name, Value, nodes) or ("generation", nodes)


def _tags(template: str) -> Iterator[tuple[str, str]]:
    at = 0
    for match in _TAG.finditer(template):
        if match.start() > at:
            yield "text", template[at:match.start()]
        yield ("value", match[1]) if match[1] is not None else ("tag", match[2].strip())
        at = match.end()
    if at < len(template):
        yield "text", template[at:]


def parse(template: str) -> list[Node]:
    """The syntax tree of a template, with constant conditions decided and constant texts joined."""
    tags = _tags(template)

    def block(ends: tuple[str, ...]) -> tuple[list[Node], str]:
        nodes: list[Node] = []
        for kind, source in tags:
            word, _, rest = source.partition(" ") if kind == "tag" else ("", "", "")
            if kind != "tag":
                value = Value(source) if kind == "text" else _expression(source)
                if value.of is None and nodes and nodes[-1][0] == "text" and nodes[-1][1].of is None:
                    nodes[-1] = ("text", Value(nodes[-1][1].constant + _text(value.constant)))
                else:
                    nodes.append(("text", value))
            elif word in ends:
                return nodes, source
            elif word == "generation":
                nodes.append(("generation", block(("endgeneration",))[0]))
            elif word == "for" and (match := re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest)):
                nodes.append(("for", match[1], _expression(match[2]), block(("endfor",))[0]))
            elif word == "if":
                branches, end = [], source
                while end != "endif":
                    condition = _expression(end.partition(" ")[2]) if end != "else" else Value(True)
                    inner, end = block(("elif", "else", "endif"))
                    if condition.of is not None or condition.constant:
                        branches.append((condition, inner))
                if branches and branches[0][0].of is None:
                    nodes.extend(branches[0][1])
                else:
                    nodes.append(("if", branches))
            else:
                raise ValueError(f"no such tag here: {source}")
        if ends:
            raise ValueError(f"missing: {ends[-1]}")
        return nodes, ""

    return block(())[0]


def _closure(nodes: list[Node]) -> Callable[[dict, Output], None]:
    steps = [_step(node) for node in nodes]

    def run(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)

    return run


def _step(node: Node) -> Callable[[dict, Output], None]:
    if node[0] == "text":
        value = node[1]
        if value.of is None:
            constant = _text(value.constant)
            return lambda names, out: out.write(constant)
        return lambda names, out: out.write(_text(value.of(names)))
    if node[0] == "for":
        _, name, items, inner = node
        body = _closure(inner)

        def loop(names: dict, out: Output) -> None:
            for item in items.get(names) or ():
                body({**names, name: item}, out)
        return loop
    if node[0] == "if":
        branches = [(condition, _closure(inner)) for condition, inner in node[1]]

        def choose(names: dict, out: Output) -> None:
            for condition, body in branches:
                if condition.get(names):
                    return body(names, out)
        return choose
    body = _closure(node[1])

    def generation(names: dict, out: Output) -> None:
        start = out.length
        body(names, out)
        out.marked.append((start, out.length))
    return generation


def compile_template(template: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function that renders the template with the given variables: the text and its marked ranges."""
    body = _closure(parse(template))

    def render(**names: Any) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        body(names, out)
        return "".join(out.parts), out.marked

    return render


def formatted(turns: Column, template: str = TEMPLATE) -> Column:
    """Render an array of turns, each with fields role and text."""
    render = compile_template(template)

    @F.pandas_udf(FORMATTED)
    def render_all(conversations: pd.Series) -> pd.DataFrame:
        rows = [render(turns=list(turns)) for turns in conversations]
        return pd.DataFrame({"text": [text for text, _ in rows],
                             "marked": [[{"start": a, "end": b} for a, b in marked] for _, marked in rows]})

    return render_all(turns)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a text that the default template made."""
    pieces = text.split(END)
    if pieces.pop():
        raise ValueError("the text goes on after its last turn")
    turns = []
    for piece in pieces:
        role, marker, said = piece.partition(TEXT)
        if not role.startswith(START) or not marker:
            raise ValueError("a turn without its markers")
        turns.append((unescape(role[len(START):]), unescape(said)))
    return turns


def conversations_formatted(rows: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row for each conversation: conv_id and formatted (its text and marked ranges)."""
    turns = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                                 F.coalesce("text", F.lit("")).alias("text"))))
    return rows.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", formatted(F.col("turns"), template).alias("formatted"))


def read_back(formatted_rows: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations hold, taken from the output alone."""
    @F.pandas_udf("n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    def digests(texts: pd.Series, marked: pd.Series) -> pd.DataFrame:
        out = []
        for text, ranges in zip(texts, marked):
            turns = read_turns(text)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            learned = "".join(unescape(text[r["start"]:r["end"]]) for r in ranges)
            out.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                        hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        return pd.DataFrame(out, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted_rows.select("conv_id", digests("formatted.text", "formatted.marked").alias("d")).select("conv_id", "d.*")
