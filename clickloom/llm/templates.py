"""A sandboxed chat template language, compiled to Python closures.

    {{ expression }}                                      outputs the value as text
    {% for name in expression %} ... {% endfor %}         with loop.index (from 0), loop.first and loop.last
    {% if ... %} ... {% elif ... %} ... {% else %} ... {% endif %}
    {% set name = expression %}                           in scope until the end of the enclosing block
    {% generation %} ... {% endgeneration %}              text that a model is trained to produce
    {# comment #}

A `-` just inside a delimiter strips the whitespace on that side. Expressions use Python syntax, limited to
literals, names, `a.key`, `a[key]`, slices, `+`, `-`, `%`, comparisons, `and`, `or`, `not`, `a if b else c`, and calls
to functions in `FUNCTIONS` or passed to the compiler. Nothing is passed to `eval`, and dot notation only looks up
keys, so a template cannot access arbitrary Python objects.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature that the sandbox does not allow."""


class RenderResult(NamedTuple):
    """A template's output, and its non-empty generation blocks as `(start, exclusive end)` in code points."""

    text: str
    generated: list[tuple[int, int]]


def _as_text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_item_or_none(container: Any, key: Any) -> Any:
    try:
        return container[key]
    except (LookupError, TypeError):
        return None


FUNCTIONS = {
    "length": lambda value: len(value or ()),
    "lower": lambda value: _as_text(value).lower(),
    "text": _as_text,
    "title": lambda value: _as_text(value).title(),
    "trim": lambda value: _as_text(value).strip(),
    "upper": lambda value: _as_text(value).upper(),
}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda left, right: int(left) % int(right),
    ast.USub: operator.neg,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, container: item in container,
    ast.NotIn: lambda item, container: item not in container,
}
_TAG_BODY_PATTERN = r"""(?:'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|[^'"])*?"""
_TAG_PATTERN = re.compile(
    rf"(?:\s*\{{\{{-|\{{\{{)(?P<output>{_TAG_BODY_PATTERN})(?:-\}}\}}\s*|\}}\}})"
    rf"|(?:\s*\{{%-|\{{%)\s*(?P<keyword>\w+)(?P<argument>{_TAG_BODY_PATTERN})(?:-%\}}\s*|%\}})"
    r"|(?:\s*\{#-|\{#).*?(?:-#\}\s*|#\})"
    r"|(?P<unclosed>\{[{%#])",
    re.DOTALL,
)


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Call:
    function: Callable
    arguments: tuple["Node", ...]


@dataclass(frozen=True)
class Conditional:
    """A conditional expression or an `if` block."""

    condition: "Node"
    then: "Node"
    otherwise: "Node"


@dataclass(frozen=True)
class Output:
    value: "Node"


@dataclass(frozen=True)
class Block:
    steps: tuple["Node", ...]


@dataclass(frozen=True)
class Loop:
    name: str
    items: "Node"
    body: "Node"


@dataclass(frozen=True)
class Binding:
    name: str
    value: "Node"
    body: "Node"


@dataclass(frozen=True)
class Generation:
    body: "Node"


Node = (
    Constant
    | Variable
    | Call
    | Conditional
    | Output
    | Block
    | Loop
    | Binding
    | Generation
)


def compile_template(
    source: str,
    constants: Mapping[str, Any] | None = None,
    functions: Mapping[str, Callable] | None = None,
) -> Callable[..., RenderResult]:
    """Compile a template to a function of keyword arguments. A missing name or key is null and renders as empty.

    `constants` holds the values known at compile time, and `functions` must be pure, so both can be constant-folded.
    """
    run = _compile_node(fold(parse(source, functions), constants or {}))

    def render(**variables: Any) -> RenderResult:
        buffer = _OutputBuffer()
        run(variables, buffer)
        return RenderResult("".join(buffer.pieces), buffer.generated)

    return render


def parse(source: str, functions: Mapping[str, Callable] | None = None) -> Node:
    """Parse a template into a syntax tree."""
    return _Parser(source, {**FUNCTIONS, **(functions or {})}).block()[0]


class _Parser:
    def __init__(self, source: str, functions: Mapping[str, Callable]):
        self._functions, self._tokens = functions, self._scan(source)

    def _scan(self, source: str) -> Iterator[Output | tuple[str, str]]:
        position = 0
        for tag in _TAG_PATTERN.finditer(source):
            yield Output(Constant(source[position : tag.start()]))
            position = tag.end()
            if tag["unclosed"]:
                raise TemplateError(f"The tag at character {tag.start()} is not closed")
            if tag["output"] is not None:
                yield Output(self._expression(tag["output"]))
            elif tag["keyword"]:
                yield tag["keyword"], tag["argument"].strip()
        yield Output(Constant(source[position:]))

    def block(self, *end_tags: str) -> tuple[Node, str, str]:
        """Parse up to one of `end_tags`, and return the block with that tag's keyword and argument."""
        nodes: list[Node] = []
        for token in self._tokens:
            match token:
                case Output():
                    nodes.append(token)
                case (keyword, argument) if keyword in end_tags:
                    return Block(tuple(nodes)), keyword, argument
                case ("if", condition):
                    nodes.append(self._choice(condition))
                case ("for", argument):
                    nodes.append(
                        Loop(*self._named(argument, r"\sin\s"), self.block("endfor")[0])
                    )
                case ("generation", ""):
                    nodes.append(Generation(self.block("endgeneration")[0]))
                case ("set", argument):
                    body, *end_tag = self.block(*end_tags)
                    return (
                        Block((*nodes, Binding(*self._named(argument, "="), body))),
                        *end_tag,
                    )
                case (keyword, _):
                    raise TemplateError(f"Unexpected tag {keyword}")
        if end_tags:
            raise TemplateError(f"Missing tag {end_tags[-1]}")
        return Block(tuple(nodes)), "", ""

    def _choice(self, condition: str) -> Node:
        then, keyword, argument = self.block("elif", "else", "endif")
        if keyword == "elif":
            return Conditional(
                self._expression(condition), then, self._choice(argument)
            )
        return Conditional(
            self._expression(condition),
            then,
            self.block("endif")[0] if keyword == "else" else Block(()),
        )

    def _named(self, argument: str, separator: str) -> tuple[str, Node]:
        if not (
            parts := re.fullmatch(rf"(\w+)\s*?{separator}(.*)", argument, re.DOTALL)
        ):
            raise TemplateError(f"Expected a name and an expression, got {argument}")
        return parts[1], self._expression(parts[2])

    def _expression(self, text: str) -> Node:
        try:
            return self._admit(ast.parse(text.strip(), mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(f"Not an expression: {text}") from error

    def _admit(self, node: ast.expr | None) -> Node:
        """Convert an allowlisted Python expression to a template node. Raise `TemplateError` for any other."""

        def make_call(function: Callable, *arguments: ast.expr | None) -> Node:
            return Call(function, tuple(map(self._admit, arguments)))

        match node:
            case None:
                return Constant(None)
            case ast.Constant(str() | int() | None as value):
                return Constant(value)
            case ast.Name(name):
                return Variable(name)
            case ast.List(items) | ast.Tuple(items):
                return make_call(lambda *values: values, *items)
            case ast.Attribute(container, key):
                return make_call(_get_item_or_none, container, ast.Constant(key))
            case ast.Subscript(container, key):
                return make_call(_get_item_or_none, container, key)
            case ast.Slice(start, end, None):
                return make_call(slice, start, end)
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return make_call(_OPERATORS[type(op)], operand)
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return make_call(_OPERATORS[type(op)], left, right)
            case ast.BoolOp(op, [first, *rest]):
                head = self._admit(first)
                tail = self._admit(ast.BoolOp(op, rest) if rest[1:] else rest[0])
                return (
                    Conditional(head, tail, head)
                    if isinstance(op, ast.And)
                    else Conditional(head, head, tail)
                )
            case ast.IfExp(condition, then, otherwise):
                return Conditional(*map(self._admit, (condition, then, otherwise)))
            case ast.Call(ast.Name(name), arguments, []) if name in self._functions:
                return make_call(self._functions[name], *arguments)
        raise TemplateError(f"Not allowed in a template: {ast.unparse(node)}")


def fold(node: Node, constants: Mapping[str, Any]) -> Node:
    """Constant-fold expressions of literals and `constants`, eliminate dead branches, and merge adjacent text."""

    def constants_without(*names: str) -> dict[str, Any]:
        return {name: value for name, value in constants.items() if name not in names}

    match node:
        case Variable(name) if name in constants:
            return Constant(constants[name])
        case Call(function, arguments):
            arguments = tuple(fold(argument, constants) for argument in arguments)
            if all(isinstance(argument, Constant) for argument in arguments):
                return Constant(function(*(argument.value for argument in arguments)))
            return Call(function, arguments)
        case Conditional(condition, then, otherwise):
            if isinstance(condition := fold(condition, constants), Constant):
                return fold(then if condition.value else otherwise, constants)
            return Conditional(
                condition, fold(then, constants), fold(otherwise, constants)
            )
        case Output(value):
            value = fold(value, constants)
            return Output(
                Constant(_as_text(value.value))
                if isinstance(value, Constant)
                else value
            )
        case Block(children):
            return _merge_nodes([fold(child, constants) for child in children])
        case Loop(name, items, body):
            return Loop(
                name,
                fold(items, constants),
                fold(body, constants_without(name, "loop")),
            )
        case Binding(name, value, body):
            if isinstance(value := fold(value, constants), Constant):
                return fold(body, {**constants, name: value.value})
            return Binding(name, value, fold(body, constants_without(name)))
        case Generation(body):
            return Generation(fold(body, constants))
    return node


def _merge_nodes(nodes: list[Node]) -> Node:
    merged: list[Node] = []
    for node in (
        child
        for node in nodes
        for child in (node.steps if isinstance(node, Block) else [node])
    ):
        match merged[-1:], node:
            case _, Output(Constant("")):
                pass
            case [Output(Constant(prev_text))], Output(Constant(text)):
                merged[-1] = Output(Constant(prev_text + text))
            case _:
                merged.append(node)
    return merged[0] if len(merged) == 1 else Block(tuple(merged))


class _OutputBuffer:
    def __init__(self):
        self.pieces: list[str] = []
        self.generated: list[tuple[int, int]] = []
        self.length = 0

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def _compile_node(node: Node) -> Callable[[dict[str, Any], _OutputBuffer], Any]:
    """Compile a node to a `(scope, buffer)` closure. Expressions return a value; other nodes write to the buffer."""
    match node:
        case Constant(value):
            return lambda scope, buffer: value
        case Variable(name):
            return lambda scope, buffer: scope.get(name)
        case Call(function, arguments):
            getters = list(map(_compile_node, arguments))
            return lambda scope, buffer: function(
                *[get_value(scope, buffer) for get_value in getters]
            )
        case Conditional(condition, then, otherwise):
            predicate, then_branch, else_branch = map(
                _compile_node, (condition, then, otherwise)
            )
            return lambda scope, buffer: (
                then_branch if predicate(scope, buffer) else else_branch
            )(scope, buffer)
        case Output(Constant(str() as text)):
            return lambda scope, buffer: buffer.write(text)
        case Output(value):
            get_value = _compile_node(value)
            return lambda scope, buffer: buffer.write(
                _as_text(get_value(scope, buffer))
            )
        case Binding(name, value, body):
            get_value, run_body = _compile_node(value), _compile_node(body)
            return lambda scope, buffer: run_body(
                {**scope, name: get_value(scope, buffer)}, buffer
            )
        case Block(children):
            return _compile_block(list(map(_compile_node, children)))
        case Loop(name, items, body):
            return _compile_loop(name, _compile_node(items), _compile_node(body))
        case Generation(body):
            return _compile_generation(_compile_node(body))


def _compile_block(steps: list[Callable]) -> Callable:
    def run(scope: dict[str, Any], buffer: _OutputBuffer) -> None:
        for step in steps:
            step(scope, buffer)

    return run


def _compile_loop(name: str, get_items: Callable, body: Callable) -> Callable:
    def run(scope: dict[str, Any], buffer: _OutputBuffer) -> None:
        items = get_items(scope, buffer) or ()
        for index, item in enumerate(items):
            loop_context = {
                "index": index,
                "first": index == 0,
                "last": index == len(items) - 1,
            }
            body({**scope, "loop": loop_context, name: item}, buffer)

    return run


def _compile_generation(body: Callable) -> Callable:
    def run(scope: dict[str, Any], buffer: _OutputBuffer) -> None:
        start = buffer.length
        num_prior_spans = len(buffer.generated)
        body(scope, buffer)
        if buffer.length > start:
            buffer.generated[num_prior_spans:] = [(start, buffer.length)]

    return run
