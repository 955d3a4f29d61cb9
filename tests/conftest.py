import importlib
import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

_fixtures = importlib.import_module("sparkfixtures")
spark, sf0001, sf001, odd, scratch = (_fixtures.spark, _fixtures.sf0001, _fixtures.sf001, _fixtures.odd,
                                      _fixtures.scratch)
