"""orderwatch: order-fulfilment monitoring as Spark DataFrame jobs.

The library turns daily open-order exports (one row per schedule line) and
stock lists into three kinds of result:

* the unconfirmed backlog: order items old enough, due soon and not fully
  confirmed (``operators.backlog``);
* delivery exceptions: lines part-delivered before the export's anchor day and
  lines confirmed but never collected (``operators.exceptions``);
* the delivery tracker: a history of every tracked promise, matched export by
  export, flagged when it moved and tagged when it needs attention
  (``operators.matching``, ``operators.focus``, ``plans.tracker``).

``sources`` reads tables, raw workbook cells and the history store,
``functions`` holds the column expressions (dates, tokens, headers),
``plans`` wires them into jobs over a folder of tables, and ``streaming``
runs the same work on lines as they arrive.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
