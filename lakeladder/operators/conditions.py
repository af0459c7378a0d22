"""Extract equality and range predicates from a join condition using Spark's SQL parser.

Spark evaluates the condition exactly as written. The predicates extracted here only determine how
rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Catalyst expression node names.
_EQUALITY_NODES = ("EqualTo", "EqualNullSafe")
_LESS_THAN_NODES = ("LessThan", "LessThanOrEqual")
_GREATER_THAN_NODES = ("GreaterThan", "GreaterThanOrEqual")
_REFERENCE_NODES = ("UnresolvedAttribute", "UnresolvedNamedLambdaVariable")
_OPAQUE_REFERENCE_NODES = ("UnresolvedStar", "Exists", "ListQuery", "ScalarSubquery")


@dataclass(frozen=True)
class JoinPredicate:
    """A predicate (``test``) and the join keys that let it match rows without a cross join.

    An equality predicate compares both sides' keys pairwise. In a range predicate, one side has a
    single key that lies between the other side's two. An equality predicate may carry an additional
    range predicate in ``narrowed``, which must also hold.
    """

    test: Column
    left_keys: list[Column]
    right_keys: list[Column]
    narrowed: JoinPredicate | None = None

    @property
    def is_range(self) -> bool:
        return len(self.left_keys) != len(self.right_keys)


def get_referenced_names(
    spark: SparkSession, condition: str
) -> set[tuple[str, ...]] | None:
    """Return the lowercased multipart names in a condition, or None if it may reference any."""
    names = set()
    stack = [_parse_expression(spark, condition)]
    while stack:
        node = stack.pop()
        if (node_type := node.nodeName()) in _OPAQUE_REFERENCE_NODES:
            return None
        if node_type in _REFERENCE_NODES:
            names.add(tuple(part.lower() for part in _seq_to_list(node.nameParts())))
        stack += _seq_to_list(node.children())
    return names


class JoinCondition:
    """A parsed join condition between two DataFrames with disjoint column names."""

    def __init__(self, condition: str, left: DataFrame, right: DataFrame):
        self._spark = left.sparkSession
        self._left_columns = set(left.columns)
        self._tree = _parse_expression(self._spark, condition)
        # Used only to resolve names and types; this join is never executed.
        self._both = left.join(right, F.lit(False))

    def columns_read(self) -> set[str]:
        return self._reads(self._tree)

    def routes(self) -> list[JoinPredicate]:
        """Return predicates such that every match satisfies at least one, or [] if none exist."""
        return self._routes(self._tree)

    def _routes(self, node: JavaObject) -> list[JoinPredicate]:
        terms = _flatten_operands("And", node)
        if predicate := self._by_equality(terms):
            return [replace(predicate, narrowed=self._by_range(terms))]
        for or_term in (term for term in terms if term.nodeName() == "Or"):
            branches = [
                self._routes(branch) for branch in _flatten_operands("Or", or_term)
            ]
            if all(branches):
                return [predicate for branch in branches for predicate in branch]
        return [predicate] if (predicate := self._by_range(terms)) else []

    def _by_equality(self, terms: list[JavaObject]) -> JoinPredicate | None:
        equalities, keys = [], {"left": [], "right": []}
        for term in (term for term in terms if term.nodeName() in _EQUALITY_NODES):
            operands = {
                self._side(operand): operand
                for operand in _seq_to_list(term.children())
            }
            if operands.keys() == keys.keys():
                equalities.append(self._column(term))
                comparison = self._resolved(term).expressions().head().child()
                for side, operand in operands.items():
                    key = self._column(operand)
                    if comparison.nodeName() in _EQUALITY_NODES and _is_coerced(
                        comparison
                    ):
                        key = self._coerced(key, comparison.left().dataType().sql())
                    # Wrapping the key in an array makes the comparison null-safe.
                    keys[side].append(
                        F.array(key) if term.nodeName() == "EqualNullSafe" else key
                    )
        return (
            JoinPredicate(reduce(and_, equalities), keys["left"], keys["right"])
            if equalities
            else None
        )

    def _by_range(self, terms: list[JavaObject]) -> JoinPredicate | None:
        inequalities = [
            pair
            for term in terms
            for pair in _extract_inequalities(term)
            if set(map(self._side, pair)) == {"left", "right"}
        ]
        for low, point in inequalities:
            for high in (
                high for operand, high in inequalities if operand.equals(point)
            ):
                value = self._column(point)
                bounds = [self._column(low), self._column(high)]
                keys = (
                    ([value], bounds)
                    if self._side(point) == "left"
                    else (bounds, [value])
                )
                return JoinPredicate(value.between(*bounds), *keys)
        return None

    def _coerced(self, key: Column, sql_type: str) -> Column:
        """Apply Spark's implicit cast to the key without failing on rows the join would skip."""
        ansi_enabled = self._spark.conf.get("spark.sql.ansi.enabled").lower() == "true"
        return key.try_cast(sql_type) if ansi_enabled else key.cast(sql_type)

    def _side(self, node: JavaObject) -> str | None:
        """Return the join side an expression references, or None for both or neither."""
        sides = {
            "left" if name in self._left_columns else "right"
            for name in self._reads(node)
        }
        return sides.pop() if len(sides) == 1 else None

    def _reads(self, node: JavaObject) -> set[str]:
        return {
            column.name()
            for column in _seq_to_list(self._resolved(node).references().toSeq())
        }

    def _resolved(self, node: JavaObject) -> JavaObject:
        return (
            self._both.select(self._column(node).alias("value"))
            ._jdf.queryExecution()
            .analyzed()
        )

    def _column(self, node: JavaObject) -> Column:
        expression_utils = getattr(
            self._spark._jvm, "org.apache.spark.sql.classic.ExpressionUtils"
        )
        return Column(expression_utils.column(node))


def _parse_expression(spark: SparkSession, condition: str) -> JavaObject:
    return spark._jsparkSession.sessionState().sqlParser().parseExpression(condition)


def _flatten_operands(operator: str, node: JavaObject) -> list[JavaObject]:
    if node.nodeName() != operator:
        return [node]
    return [
        *_flatten_operands(operator, node.left()),
        *_flatten_operands(operator, node.right()),
    ]


def _extract_inequalities(term: JavaObject) -> Iterator[tuple[JavaObject, JavaObject]]:
    """Yield the expression pairs ``(a, b)`` for which the term implies ``a <= b``."""
    node_type = term.nodeName()
    if node_type in _LESS_THAN_NODES:
        yield term.left(), term.right()
    elif node_type in _GREATER_THAN_NODES:
        yield term.right(), term.left()
    elif node_type == "UnresolvedFunction" and _seq_to_list(term.nameParts()) == [
        "between"
    ]:
        value, low, high = _seq_to_list(term.children())
        yield from [(low, value), (value, high)]


def _is_coerced(comparison: JavaObject) -> bool:
    return any(
        operand.nodeName() == "Cast" for operand in _seq_to_list(comparison.children())
    )


def _seq_to_list(sequence: JavaObject) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]
