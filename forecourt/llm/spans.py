"""SQL expression builders for text spans. The expressions are row-local, so need no shuffle, and run in subquadratic time.

A span is a struct whose first fields are ``start`` and ``end``: zero-based code point offsets, with ``end`` exclusive.
"""


def bind_variables(result: str, **bindings: str) -> str:
    """Wrap ``result`` in SQL let-bindings. Each binding is evaluated once and may refer to earlier ones."""
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def prefix_scan(array_name: str, combine_template: str) -> str:
    """Build an inclusive Hillis-Steele scan of the named array, using a binary operator template such as ``{} + {}``."""
    combine_expr = combine_template.format("own", "totals[place - shiftleft(1, level)]")
    return (
        f"aggregate(sequence(0, int(log2(size({array_name}) + 1))), {array_name}, (totals, level) -> "
        f"transform(totals, (own, place) -> IF(place < shiftleft(1, level), own, {combine_expr})))"
    )


def reach(spans: str) -> str:
    """Build an array of the maximum ``end`` preceding each of the sorted ``spans``, followed by the overall maximum."""
    return bind_variables(
        prefix_scan("ends", "greatest({}, {})"),
        ends=f"concat(array(0), transform({spans}, s -> s.end))",
    )


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Build SQL that replaces the sorted ``spans`` in ``text`` with ``replacement``, an expression that may use ``span``.

    Spans may overlap. A span fully covered by earlier spans gets no replacement of its own.
    """

    def substring_sql(start: str, end: str) -> str:
        # UTF-32 is fixed-width, so slicing needs no scan. Prepend a byte order mark because the decoder strips a leading one.
        return f"decode(concat(X'0000FEFF', substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    segment = f"concat({substring_sql('reached[i]', 'span.start')}, IF(span.end > reached[i], {replacement}, ''))"
    suffix = substring_sql("reached[size(given.spans)]", "length(given.text)")
    replaced = bind_variables(
        f"concat(array_join(transform(given.spans, (span, i) -> {segment}), ''), {suffix})",
        wide="encode(given.text, 'UTF-32')",
        reached=reach("given.spans"),
    )
    return bind_variables(
        f"IF(size(given.spans) > 0, {replaced}, given.text)",
        given=f"named_struct('text', {text}, 'spans', {spans})",
    )
