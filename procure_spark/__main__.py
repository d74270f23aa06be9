import sys

from procure_spark.cli import main

sys.exit(main())
