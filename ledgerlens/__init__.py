"""ledgerlens: audit advertising spend and reconcile reported against invoiced revenue on Spark.

The package is a set of functions from DataFrames to a DataFrame. Each one declares its
logical plan with the DataFrame API and leaves the physical strategy to Catalyst and
adaptive query execution, so the same code runs on a laptop and on a large cluster.

Layout:

* ``sources``    reading the four ledgers and the budget plan, valid-event parsing, daily sums.
* ``functions``  column expressions shared by the operators: exact rounding, bands, labels.
* ``operators``  the analyses, one module per family (reconcile, roas, attribution, ...).
* ``plans``      end-to-end jobs over a data folder, and composite runs that write results.
* ``streaming``  incremental versions of the daily funnel and the daily reconciliation.
"""

from ledgerlens.model import FunnelSpec, STANDARD_FUNNEL

__all__ = ["FunnelSpec", "STANDARD_FUNNEL"]
__version__ = "0.1.0"
