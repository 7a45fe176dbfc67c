"""Constraints become trusted after a validation scan and stay trusted through validated writes."""

import pytest

from tenantframe.operators import constraints
from tenantframe.operators.constraints import (
    ConstraintViolationError,
    check,
    foreign_key,
    not_null,
    primary_key,
    unique,
)

SCHEMA = "id int, amount int"


def get_trusted_flags(table):
    return {
        constraint.name: constraint.trusted
        for constraint in table.snapshot().constraints
    }


@pytest.fixture
def checked(frame, table):
    table.replace(frame(SCHEMA, (1, 5), (2, None)))
    constraints.add_constraints(
        table,
        primary_key("pk", "id"),
        check("positive", "amount > 0"),
        not_null("amount"),
    )
    return table


def test_null_handling_per_constraint_type(frame):
    df = frame(SCHEMA, (1, 1), (1, 2), (None, None), (3, None), (4, 9))
    rules = [
        primary_key("primary", "id"),
        unique("alternate", "id"),
        unique("nulls_collide", "amount"),
        unique("filtered", "id", where="amount > 1"),
        check("unknown_passes", "amount < 9"),
        foreign_key("null_passes", "parents", {"amount": "id"}),
    ]
    violation_counts = constraints.count_violations(df, rules, {"parents": df})
    assert [violation_counts[rule.name] for rule in rules] == [3, 2, 2, 0, 1, 2]


def test_constraint_is_untrusted_until_validation_passes(checked):
    assert not any(get_trusted_flags(checked).values())
    assert constraints.validate_constraints(checked) == {
        "pk": 0,
        "positive": 0,
        "amount_required": 1,
    }
    assert get_trusted_flags(checked) == {
        "pk": True,
        "positive": True,
        "amount_required": False,
    }


@pytest.mark.parametrize(
    ("row", "broken"), [((1, 7), {"pk": 2}), ((3, -1), {"positive": 1})]
)
def test_publish_rejects_rows_violating_trusted_constraint(checked, frame, row, broken):
    constraints.validate_constraints(checked)
    with pytest.raises(ConstraintViolationError) as exc_info:
        constraints.publish(checked, checked.draft(frame(SCHEMA, row), append=True))
    assert exc_info.value.violations == broken
    assert checked.read().count() == 2


def test_validated_writes_preserve_trust_and_unvalidated_writes_reset_it(
    checked, frame
):
    constraints.validate_constraints(checked)
    constraints.publish(checked, checked.draft(frame(SCHEMA, (3, 1)), append=True))
    assert get_trusted_flags(checked) == {
        "pk": True,
        "positive": True,
        "amount_required": False,
    }
    checked.append(frame(SCHEMA, (4, 1)))
    assert not any(get_trusted_flags(checked).values())


def test_drop_constraints_ignores_unknown_names(checked):
    constraints.drop_constraints(checked, "positive", "no_such_rule")
    assert set(get_trusted_flags(checked)) == {"pk", "amount_required"}
