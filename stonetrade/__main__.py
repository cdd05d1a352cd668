from stonetrade.cli import main

raise SystemExit(main())
