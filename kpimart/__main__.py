from kpimart.cli import main

raise SystemExit(main())
