import random
from unittest.mock import Mock

from varve.operators import components


def reference_components(pairs):
    groups = {member: {member} for member, _ in pairs}
    first_member = {}
    for member, link in pairs:
        if link is not None:
            merged = groups[member] | groups[first_member.setdefault(link, member)]
            groups.update(dict.fromkeys(merged, merged))
    return {member: min(group) for member, group in groups.items()}


def make_chain_pairs(members, link_prefix):
    return [
        (member, f"{link_prefix}-{position + offset}")
        for position, member in enumerate(members)
        for offset in (0, 1)
    ]


def test_chains_hubs_and_isolated_nodes_match_reference_in_few_iterations(
    frame, monkeypatch
):
    rng = random.Random(4)
    pairs = {
        *make_chain_pairs(range(200), "sorted"),
        *make_chain_pairs(rng.sample(range(1000, 1200), 200), "shuffled"),
        *((member, "public") for member in range(2000, 2500)),
        *(
            (rng.randrange(2400, 2900), f"random-{rng.randrange(400)}")
            for _ in range(500)
        ),
        *((member, None) for member in (-1, 5, 9000)),
    }
    materialize_spy = Mock(wraps=components.materialize)
    monkeypatch.setattr(components, "materialize", materialize_spy)

    groups = components.connected_components(
        frame("member int, link string", pairs), "member", "link"
    )

    assert sorted(groups.collect()) == sorted(reference_components(pairs).items())
    assert materialize_spy.call_count <= 10
