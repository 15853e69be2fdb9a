"""Read physical-plan facts (node names, scan metrics) after a DataFrame ran."""


def nodes(df):
    plan = df._jdf.queryExecution().executedPlan()

    def walk(p):
        yield p
        name = p.nodeName()
        if name == "AdaptiveSparkPlan":
            yield from walk(p.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk(p.plan())
        it = p.children().iterator()
        while it.hasNext():
            yield from walk(it.next())
    return list(walk(plan))


def names(df):
    return [n.nodeName() for n in nodes(df)]


def scan_metric(df, metric="numFiles"):
    total = 0
    for n in nodes(df):
        if "Scan" in n.nodeName():
            m = n.metrics()
            if m.contains(metric):
                total += m.apply(metric).value()
    return total


def exchanged_rows(df):
    """Rows written by all shuffles of a DataFrame that ran."""
    df.collect()
    found = [n.metrics().apply("shuffleRecordsWritten").value() for n in nodes(df)
             if n.nodeName() == "Exchange" and n.metrics().contains("shuffleRecordsWritten")]
    assert found
    return sum(found)
